"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_duckdb, collect_sorted_rows

pytestmark = pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])


def sorted_delays(data_dir: str, group_keys: str) -> dict[tuple, list[int]]:
    grouped_delays = query_duckdb(
        data_dir,
        f"""SELECT {group_keys}, list(delay_s ORDER BY delay_s) FROM timed_visits
        WHERE delay_s IS NOT NULL GROUP BY ALL""",
    )
    return {row[:-1]: row[-1] for row in collect_sorted_rows(grouped_delays)}


def is_near_quantile(
    value: int, delays: list[int], probability: float, rank_error: float
) -> bool:
    n_below = bisect_left(delays, value)
    n_at_or_below = bisect_right(delays, value)
    return (
        n_below < n_at_or_below
        and n_at_or_below >= math.floor((probability - rank_error) * len(delays))
        and n_below <= math.ceil((probability + rank_error) * len(delays))
    )


@pytest.mark.parametrize("job", ["approx_delay_quantiles"])
def test_delay_quantile_rank_error_is_within_half_percent(data_dir, result):
    exact = sorted_delays(data_dir, "'stop', stop_ref") | sorted_delays(
        data_dir, "'network', NULL"
    )
    assert result.num_rows == len(exact)
    for grain, stop, n_delays, *quantiles in collect_sorted_rows(result):
        assert n_delays == len(exact[grain, stop])
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert is_near_quantile(value, exact[grain, stop], probability, 0.005)


@pytest.mark.parametrize("job", ["stream_approx_tail_delay"])
def test_streaming_p95_delay_rank_error_is_within_one_percent(data_dir, result):
    exact = sorted_delays(data_dir, "operator_ref, window_start")
    assert result.num_rows == len(exact)
    for operator, hour, n_delays, max_delay, p95_delay in collect_sorted_rows(result):
        delays = exact[operator, hour]
        assert (n_delays, max_delay) == (len(delays), delays[-1])
        assert is_near_quantile(p95_delay, delays, 0.95, 0.01)


@pytest.mark.parametrize("job", ["approx_distinct_journeys"])
def test_distinct_journey_counts_are_within_five_percent(data_dir, result):
    exact = query_duckdb(data_dir, "FROM exact_journey_counts")
    for approx_row, exact_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)
