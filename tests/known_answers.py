"""Small synthetic inputs for each report, with hand-computed expected results.

The rows cover edge cases: ties, nulls, duplicates and boundary values.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from tests.support import T0_S as S
from tests.support import (
    make_stop_response,
    at,
    make_response_body,
    make_monitored_stops,
    make_envelope,
    make_payload,
    make_visit,
)

HOUR, DAY = 3600, 86400
H16 = "2020-03-22 16:00:00"
H17 = "2020-03-22 17:00:00"
SUNDAY = date(2020, 3, 22)
MONDAY = date(2020, 3, 23)


class KnownAnswerCase(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]


def make_visits_case(visits: list[dict], *expected: tuple) -> KnownAnswerCase:
    return KnownAnswerCase({"stop_visits": visits}, list(expected))


def make_departure_visit(
    journey: str, aimed: int, delay: int, stop: str = "s1", **fields
) -> dict:
    return make_visit(
        journey, stop, aimed_departure=aimed, expected_departure=aimed + delay, **fields
    )


def make_two_stop_journey(
    journey: str,
    stops: str,
    departure=None,
    arrival=None,
    time_prefix="expected",
    **fields,
) -> list:
    """Build the visits of a two-stop journey; ``fields`` apply only to the second call."""
    origin, destination = stops.split()
    return [
        make_visit(
            journey,
            origin,
            call_order=1,
            **{"aimed_departure": 0, f"{time_prefix}_departure": departure},
        ),
        make_visit(
            journey,
            destination,
            call_order=2,
            **{f"{time_prefix}_arrival": arrival},
            **fields,
        ),
    ]


def make_dwell_visit(journey: str, arrival, departure, platform="1", **fields) -> dict:
    times = {"expected_arrival": arrival, "expected_departure": departure}
    return make_visit(journey, platform=platform, **times, **fields)


def expected_hub_pagerank(n_iterations: int) -> float:
    """Return the hub's PageRank in a three-stop graph where the other two link only to the hub."""
    return 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * (-0.85) ** n_iterations


CORE_CASES = {
    "monitored_visits": KnownAnswerCase(
        {
            "stop_visits": [make_visit(visit_id=1)] * 2
            + [make_visit(stop=s) for s in ("S1", "s1 ", None)],
            "monitored_stops": make_monitored_stops("l1", "s1", "s1")
            + make_monitored_stops("l2", "s1"),
        },
        [(1, at(0), "j1", "s1", "S1", "END", None, None, None)] * 2,
    ),
    "table_measures": make_visits_case(
        [
            *(
                make_visit(sent=sent, delay=d)
                for sent, d in [(0, 10), (HOUR - 1, 20), (HOUR, -5)]
            ),
            make_visit(None, "s2", stop_name=""),
        ],
        *(
            ("wait", name, 3, 3, None)
            for name in ("window_start", "window_end", "stop_ref")
        ),
        *(("wait", name, 3, 3, None) for name in ("stop_name", "destination")),
        ("wait", "journey_ref", 3, 2, None),
        ("wait", "delay_s", 3, 2, 15),
        *(("passages", name, 2, 2, None) for name in ("stop_name", "destination")),
        ("passages", "journey_ref", 2, 1, None),
        ("passages", "departure_s", 2, 1, S + 1020),
        ("passages", "arrival_s", 2, 0, None),
    ),
    "stream_passages": KnownAnswerCase(
        {
            "envelopes": [
                make_envelope(
                    make_payload(
                        make_visit(delay=30), make_visit(None, "s3", aimed_departure=5)
                    )
                ),
                make_envelope(
                    make_payload(make_visit(delay=10, expected_arrival=900)), 60
                ),
                make_envelope(
                    make_payload(
                        make_visit(stop="s2", stop_name="S1", expected_arrival=950)
                    ),
                    -DAY,
                ),
                make_envelope(make_payload(make_visit(delay=99))[:-1]),
            ]
        },
        [(None, "S3", "END", None, None), ("j1", "S1", "END", S + 1030, S + 950)],
    ),
    "responses_to_station_report": KnownAnswerCase(
        {
            "stop_responses": [
                make_stop_response(
                    1,
                    "s1",
                    make_response_body(
                        make_visit(delay=10), make_visit("j2", delay=30)
                    ),
                    attempt=2,
                ),
                make_stop_response(
                    1, "s1", make_response_body(make_visit(delay=99)), http_status=401
                ),
                make_stop_response(
                    1,
                    "unlisted",
                    make_response_body(make_visit("j3", delay=99)),
                    fetched=HOUR,
                ),
                make_stop_response(
                    2, "s1", make_response_body(make_visit()), fetched=HOUR - 1
                ),
            ],
            "monitored_stops": make_monitored_stops("l1", "s1", "s1"),
        },
        [("S1", H16, None, 1), ("S1", H17, 20.0, 2)],
    ),
    "final_calls": make_visits_case(
        [
            *[make_visit(delay=50)] * 2,
            make_visit(sent=60, delay=20),
            make_visit(
                sent=60, aimed_departure=1000, call_order=2, arrival_status="ON_TIME"
            ),
            make_visit(None),
        ],
        (
            "j1",
            "s1",
            "l1",
            2,
            "ON_TIME",
            None,
            None,
            S + 1000,
            None,
            None,
            3,
            at(0),
            at(60),
        ),
    ),
    "schema_drift": KnownAnswerCase(
        {
            "schema_templates": [
                {"template_name": "standard", "document": '{"a":1,"b":[{"c":null}]}'}
            ],
            "envelopes": [
                *[
                    make_envelope(
                        '{"a":2,"A":"x","b":[{"c":1},{"c":""},{"c":null}],"e":[]}'
                    )
                ]
                * 2,
                make_envelope('{"b":[{"c":true}]}', 5),
                make_envelope('{"cut":1'),
            ],
        },
        [("A", 1, 1, at(0), at(0)), ("b[].c", 3, 2, at(0), at(5))],
    ),
}

DASHBOARD_CASES = {
    "station_wait_by_timetable": make_visits_case(
        [
            make_departure_visit("j1", HOUR - 1, 10, sent=-2 * HOUR),
            make_departure_visit("j1", HOUR - 1, 30),
            make_visit("j2", aimed_departure=HOUR),
            make_visit("j3"),
        ],
        ("S1", H16, 30.0, 1),
        ("S1", H17, None, 1),
    ),
    # Reported progress is 20%, 80%, then past b; final times give 12.5%, 50%, then still before b.
    "position_report_accuracy": make_visits_case(
        [
            make_visit(stop="a", sent=-1, expected_departure=-100),
            make_visit(stop="b", sent=-1, expected_arrival=400, expected_departure=450),
            make_visit(stop="c", sent=-1, expected_arrival=1000),
            make_visit(
                stop="b", sent=601, expected_arrival=700, expected_departure=750
            ),
        ],
        (H16, 3, 3, 2, 18.75),
    ),
    "worst_stations_per_hour": make_visits_case(
        [
            *(make_visit(stop=stop, delay=10) for stop in "jihgfedcba"),
            *(
                make_visit(journey, "k", delay=d)
                for journey, d in [("j1", 5), ("j1", 40), ("j2", 20)]
            ),
            make_visit(stop=None, delay=99),
            make_visit(stop="z"),
        ],
        (H16, 1, "K", 30.0, 2),
        *((H16, rank, name, 10.0, 1) for rank, name in enumerate("ABCDEFGHI", 2)),
    ),
    "station_delay_anomalies": make_visits_case(
        [
            make_visit(stop=stop, sent=hour * HOUR, delay=delay)
            for stop, delays in [
                ("steady", [0, 0, 0, 120, 121]),
                (None, [0, 100, 200, 401]),
                ("restless", [0, 100, 200, 400]),
            ]
            for hour, delay in enumerate(delays)
        ],
        (None, "2020-03-22 19:00:00", 401, 100, 100),
        ("STEADY", "2020-03-22 20:00:00", 121, 0, 0),
    ),
}

FEED_HEALTH_CASES = {
    "prediction_history": make_visits_case(
        [
            make_visit(sent=s, delay=d)
            for s, d in [(0, None), (10, 5), (20, 9), (20, 5), (30, None)]
        ],
        ("j1", "s1", 1, None, None, at(0), at(10), 1),
        ("j1", "s1", 2, None, S + 1005, at(10), at(30), 2),
        ("j1", "s1", 3, None, None, at(30), None, 1),
    ),
    "prediction_coverage": make_visits_case(
        [
            *[make_visit(delay=0)] * 2,
            make_visit("dark", aimed_departure=0, expected_departure="soon"),
            make_visit("arrival_only", aimed_departure=0, expected_arrival=0),
            make_visit(None),
            make_visit(sent=HOUR, line_ref=None),
        ],
        ("l1", H16, 4, 3, 1, 1 / 3, 1),
        (None, H17, 1, 0, 0, None, 1),
    ),
    "prediction_staleness": make_visits_case(
        [
            *(make_visit(sent=0.9, delay=0, recorded_at=-age) for age in (600, -5, 10)),
            *[make_visit(delay=0, recorded_at=-601)] * 2,
            make_visit(recorded_at=-9999),
        ],
        (None, H16, 4, 1, 301.5, 10, 601),
    ),
    "prediction_error_by_horizon": make_visits_case(
        [
            make_visit(sent=sent, delay=delay)
            for sent, delay in [
                (681, -20),
                (710, 10),
                (900, 40),
                (1001, 0),
                (2000, 77),
                (2000, 0),
            ]
        ]
        + [make_visit("no_outcome", delay=5), make_visit("no_outcome", sent=1)],
        ("l1", -5, 1, 0.0, 0.0, 0),
        ("l1", 0, 2, 10.0, 30.0, 40),
        ("l1", 5, 1, 10.0, 10.0, 10),
    ),
    "stop_name_catalog": make_visits_case(
        [
            *[make_visit(stop_name="b")] * 2,
            *(make_visit(stop=stop, stop_name="B") for stop in ("s1", "s2", None)),
            *(make_visit(stop="s3", stop_name=name) for name in ("", None)),
        ],
        ("s1", "B", 2, 1, 2),
        ("s2", "B", 1, 0, 2),
        ("s3", None, 0, 0, 0),
    ),
    "poll_round_completeness": KnownAnswerCase(
        {
            "stop_responses": [
                make_stop_response(1, "s1", attempt=2, fetched=1),
                make_stop_response(1, "s1", http_status=401),
                make_stop_response(1, "s2", http_status=None),
                make_stop_response(1, "unlisted", fetched=3),
                make_stop_response(1, "s1", feed="l2"),
            ],
            "monitored_stops": make_monitored_stops("l1", "s1", "s2", "s3", "s1"),
        },
        [
            (1, "l1", 3, 1, 1, 1, 1, 1, at(0), at(3)),
            (1, "l2", 0, 0, 0, 0, 1, 0, at(0), at(0)),
        ],
    ),
    "stop_answer_health": KnownAnswerCase(
        {
            "stop_responses": [
                make_stop_response(
                    1,
                    "s1",
                    make_response_body(make_visit(), None, make_visit()),
                    attempt=2,
                    fetched=1,
                ),
                make_stop_response(1, "s1", http_status=401),
                make_stop_response(2, "s1", None, http_status=None),
                make_stop_response(3, "s1", make_response_body(make_visit())[:-1]),
                make_stop_response(4, "s1", make_response_body(), feed="l2", fetched=9),
                make_stop_response(
                    1, "s2", make_response_body(make_visit()), http_status=502
                ),
            ]
        },
        [("s1", 4, 1, 1, 1, 1, 2, at(1)), ("s2", 1, 1, 0, 0, 0, 0, None)],
    ),
    "feed_outages": KnownAnswerCase(
        {
            "envelopes": [
                *(make_envelope(None, sent) for sent in (0, 900, 900, 1800.5)),
                *(make_envelope(None, sent, feed=None) for sent in (0, 9000)),
            ]
        },
        [("l1", at(900), at(1800.5), 900)],
    ),
    "watermark_loss_audit": KnownAnswerCase(
        {
            "envelopes": [
                make_envelope(None, sent, arrived_at=at(DAY))
                for sent in (HOUR + 10, HOUR - 1, HOUR, -4000)
            ]
            * 2
        },
        [
            (10, 4, 2, 2, 2),
            *((s, 4, 1, 1, 1) for s in (60, 600, HOUR)),
            (DAY, 4, 0, 0, 0),
        ],
    ),
    "silent_stops": KnownAnswerCase(
        {
            "stop_visits": [
                make_visit(sent=8 * HOUR - 1, delay=0),
                *[make_visit(sent=8 * HOUR)] * 2,
            ],
            "monitored_stops": make_monitored_stops("l1", "s1", "s2", "s2")
            + make_monitored_stops("l2", "s1"),
        },
        [("s1", MONDAY, 1, 2), ("s2", SUNDAY, 0, 1), ("s2", MONDAY, 0, 1)],
    ),
    "polling_list_gaps": KnownAnswerCase(
        {
            "stop_visits": [
                *(
                    make_visit(stop=stop, line_ref="l2b")
                    for stop in ("hub", "s1", "branch", "branch")
                ),
                *(
                    make_visit("j2", stop, line_ref="l2b")
                    for stop in ("branch", "lonely", None)
                ),
            ],
            "monitored_stops": make_monitored_stops("l1", "hub")
            + make_monitored_stops("l2", "hub", "s1", "idle"),
        },
        [
            ("branch", "unlisted", "l2", 2),
            ("idle", "never_served", "l2", 0),
            ("lonely", "unlisted", None, 1),
        ],
    ),
    "poll_yield": make_visits_case(
        [
            *(
                make_visit(sent=s, delay=d)
                for s, d in enumerate([None, None, 5, 5, 6, None, 6])
            ),
            *(make_visit("dark", sent=sent, line_ref="l2") for sent in (0, 1, 1)),
        ],
        ("l1", H16, 1, 2, 1, 1, 2, 3 / 7),
        ("l2", H16, 0, 0, 0, 0, 2, 0.0),
    ),
}

SERVICE_CASES = {
    "trains_running": make_visits_case(
        [
            make_dwell_visit("whole_hour", HOUR, 0),
            make_dwell_visit("first", 1800, 900),
            make_dwell_visit("second", HOUR + 100, 1800),
            make_dwell_visit("never", 100, 100),
            make_dwell_visit("midnight", 8 * HOUR + 50, 8 * HOUR - 100, line_ref=None),
        ],
        ("l1", H16, 3, 2, 6300),
        ("l1", H17, 1, 1, 100),
        (None, "2020-03-22 23:00:00", 1, 1, 100),
        (None, "2020-03-23 00:00:00", 1, 1, 50),
    ),
    "journey_summary": make_visits_case(
        [
            make_visit(stop="b", call_order=1, delay=40),
            make_visit(stop="a", call_order=1, line_ref=None),
            make_visit(
                stop="c", call_order=2, aimed_arrival=2000, expected_arrival=1990
            ),
            make_visit(stop="unordered", delay=999),
        ],
        ("j1", "l1", ["a", "b", "c"], 3, None, -10, 40),
    ),
    "segment_run_times": make_visits_case(
        [
            c
            for s in (100, 130, 0, None)
            for c in make_two_stop_journey(f"{s}", "a b", 0, s, aimed_arrival=100)
        ],
        ("a", "b", 2, 115.0, 100.0, 100, 30),
    ),
    "dwell_times": make_visits_case(
        [
            make_dwell_visit(
                f"{dwell}", 0, dwell, aimed_arrival=0, aimed_departure=planned
            )
            for dwell, planned in [(30, 30), (60, 30), (0, 0), (-1, 30), (None, 30)]
        ],
        ("s1", 3, 30.0, 20.0, 60, 1),
    ),
    "headway_waits": make_visits_case(
        [
            *(
                make_departure_visit(f"j{n}", -60, 60 + s)
                for n, s in enumerate([0, 0, 900, 8 * HOUR])
            ),
            make_visit("timetabled", aimed_departure=300),
            make_departure_visit("dropped", 600, 0, arrival_status="cancelled"),
        ],
        ("l1", "s1", None, SUNDAY, 3, 300.0, 600, 250.0),
    ),
    "missed_connections": make_visits_case(
        [
            *(
                make_visit("in", s, aimed_arrival=0, expected_arrival=30)
                for s in ("s1", "s2", "s3")
            ),
            make_departure_visit("too_soon", 119, 0, line_ref="l2"),
            make_departure_visit("a_same_line", 120, 0),
            *(
                make_departure_visit(name, 120, 29, line_ref="l2")
                for name in ("tie2", "tie1")
            ),
            make_visit("last", "s2", aimed_departure=1800, line_ref="l2"),
            make_visit("too_late", "s3", aimed_departure=1801, line_ref="l2"),
        ],
        ("in", "s1", "tie1", 120, 119, True),
        ("in", "s2", "last", 1800, None, None),
    ),
    "fill_missing_delays": make_visits_case(
        [
            make_visit(stop="a", call_order=1, aimed_departure=500),
            make_visit(stop="c", call_order=2, aimed_departure=1500),
            make_visit(stop="b", call_order=2, delay=60),
            make_visit(stop="unordered", delay=9),
            make_visit("j2", "d", call_order=3, aimed_departure=2000),
        ],
        ("j1", "a", 1, 0, "timetable", S + 500),
        ("j1", "b", 2, 60, "live", S + 1060),
        ("j1", "c", 2, 60, "carried", S + 1560),
        ("j2", "d", 3, 0, "timetable", S + 2000),
    ),
    "platform_changes": make_visits_case(
        [
            make_visit(visit_id=1, platform="A"),
            make_visit(visit_id=2, sent=10),
            *[
                make_visit(
                    visit_id=3,
                    sent=20,
                    platform="B",
                    aimed_departure=100,
                    aimed_arrival=0,
                )
            ]
            * 2,
            make_visit(visit_id=4, sent=20, platform="A", aimed_arrival=15),
            make_visit(visit_id=5, sent=30, platform="a"),
        ],
        (3, "j1", "s1", "A", "B", at(20), 80),
        (4, "j1", "s1", "B", "A", at(20), -5),
        (5, "j1", "s1", "A", "a", at(30), None),
    ),
    "destination_changes": make_visits_case(
        [
            make_visit(sent=sent, destination_ref=destination)
            for sent, destination in [
                (0, "X"),
                (10, None),
                (20, "Z"),
                (20, "Y"),
                (30, "Y"),
            ]
        ],
        ("j1", at(20), "l1", "X", "Y"),
    ),
    "platform_conflicts": make_visits_case(
        [
            make_dwell_visit("first", 0, 100),
            make_dwell_visit("just_in_time", 100, 200),
            make_dwell_visit("blocked", 150, 160),
            *(
                make_dwell_visit(f"at_{platform}", 150, 160, platform)
                for platform in ("2", "", None)
            ),
            make_dwell_visit("dropped", 150, 300, arrival_status="CANCELLED"),
        ],
        ("s1", "1", "blocked", S + 150, "just_in_time", 50),
    ),
    "overtakings": make_visits_case(
        [
            *make_two_stop_journey("slow", "a b", 0, 500),
            *make_two_stop_journey("fast", "a b", 100, 400),
            *make_two_stop_journey("leaves_together", "a b", 0, 450),
            *make_two_stop_journey("arrives_together", "a b", 200, 500),
            *make_two_stop_journey("opposite", "b a", 100, 200),
        ],
        ("a", "b", "fast", S + 100, "slow", 100),
    ),
    "line_punctuality": make_visits_case(
        [
            *(make_visit(f"{delay}", delay=delay) for delay in (-10, 299, 300, 400)),
            *(
                make_visit(f"dark_{line}", aimed_departure=0, line_ref=line)
                for line in ("l1", None)
            ),
            make_visit("no_timetable"),
        ],
        ("l1", SUNDAY, 5, 4, 2, 0.5, 299, 400),
        (None, SUNDAY, 1, 0, 0, None, None, None),
    ),
    "delay_rollup": make_visits_case(
        [
            make_visit(delay=10),
            make_visit(stop="s2"),
            make_visit("j2", delay=30, operator_ref="o", line_ref=None),
        ],
        ("network", None, None, None, 3, 2, 2, 20.0, 30),
        ("operator", None, None, None, 2, 1, 1, 10.0, 10),
        ("operator", "o", None, None, 1, 1, 1, 30.0, 30),
        ("line", None, "l1", None, 2, 1, 1, 10.0, 10),
        ("line", "o", None, None, 1, 1, 1, 30.0, 30),
        ("stop", None, "l1", "s1", 1, 1, 1, 10.0, 10),
        ("stop", None, "l1", "s2", 1, 1, 0, None, None),
        ("stop", "o", None, "s1", 1, 1, 1, 30.0, 30),
    ),
    "disruption_episodes": make_visits_case(
        [
            make_departure_visit("first", 0, 300),
            make_departure_visit("touching", 300, 400),
            make_departure_visit("nearly_late", 650, 299),
            make_departure_visit("apart", 701, 300),
            make_departure_visit("no_line", 0, 900, line_ref=None),
        ],
        ("l1", S, S + 700, 2, 2, 1, 400),
        ("l1", S + 701, S + 1001, 1, 1, 1, 300),
    ),
    "chronic_late_trains": make_visits_case(
        [
            make_departure_visit(
                f"{number}/{day}", day * DAY, delay, train_number=number
            )
            for number, delays in [
                ("7", [300, 400, 299, 501]),
                ("8", [900, 0]),
                (None, [900, 900]),
            ]
            for day, delay in enumerate(delays)
        ],
        ("l1", "7", 4, 3, 2, 375.0),
    ),
    "cancellation_rates": make_visits_case(
        [
            make_visit(journey, stop, arrival_status=status)
            for journey, stop, status in [
                *[("whole", "a", "CANCELLED"), ("whole", "b", "cancelled")],
                *[("part", "a", "CANCELLED"), ("part", "b", None)],
                *[("restored", "a", "CANCELLED"), ("restored", "a", "ON_TIME")],
                ("padded", "a", " CANCELLED"),
            ]
        ],
        ("l1", SUNDAY, 4, 1, 1, 1, 0.25),
    ),
    "knock_on_chains": make_visits_case(
        [
            make_departure_visit(*call, destination_ref="X")
            for call in [
                ("j1", 0, 300, "a"),
                ("j1", 100, 310, "b"),
                ("follower", 1900, 320, "b"),
                ("too_far_behind", 3701, 330, "b"),
                ("nearly_late", 50, 299, "a"),
            ]
        ],
        ("j1", "a", 300, "j1", "a", 0),
        ("j1", "b", 310, "j1", "a", 1),
        ("follower", "b", 320, "j1", "a", 2),
        ("too_far_behind", "b", 330, "too_far_behind", "b", 0),
    ),
}

NETWORK_CASES = {
    "network_components": make_visits_case(
        [
            *make_two_stop_journey("1", "b a"),
            *make_two_stop_journey("2", "c b"),
            make_visit("3", "lone", call_order=1),
            make_visit("1", "z"),
        ],
        *((stop, "a", 3) for stop in "abc"),
        ("lone", "lone", 1),
    ),
    "hub_travel_times": make_visits_case(
        [
            call
            for stops, travel_time in [
                *[("hub a", 100), ("a b", 100), ("hub b", 200), ("b d", 50)],
                *[("hub free", 0), ("hub untimed", None), ("inbound hub", 10)],
            ]
            for call in make_two_stop_journey(stops, stops, 0, travel_time, "aimed")
        ],
        ("hub", 0, 0),
        ("a", 100, 1),
        ("b", 200, 1),
        ("d", 250, 2),
    ),
    "earliest_arrivals": make_visits_case(
        [
            *make_two_stop_journey("first", "hub a", 0, 100, "aimed"),
            *make_two_stop_journey("just_caught", "a b", 100, 200),
            *make_two_stop_journey("just_missed", "a c", 99, 150),
            *make_two_stop_journey("gone", "hub d", -1, 50),
            *make_two_stop_journey("direct", "hub b", 0, 300),
            *make_two_stop_journey(
                "dropped", "hub e", 0, 50, arrival_status="Cancelled"
            ),
        ],
        ("hub", S, 0),
        ("a", S + 100, 100),
        ("b", S + 200, 200),
    ),
    "stop_centrality": make_visits_case(
        [
            c
            for n, s in enumerate(["a b", "a b", "a c", "b a", "c a"])
            for c in make_two_stop_journey(f"{n}", s)
        ],
        ("a", expected_hub_pagerank(20)),
        ("b", 0.05 + 0.85 * expected_hub_pagerank(19) * 2 / 3),
        ("c", 0.05 + 0.85 * expected_hub_pagerank(19) / 3),
    ),
}

CASES = CORE_CASES | DASHBOARD_CASES | FEED_HEALTH_CASES | SERVICE_CASES | NETWORK_CASES
