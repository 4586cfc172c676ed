"""Small synthetic input tables that exercise edge cases.

Low-cardinality keys and coarse timestamps produce many ties and boundary values. Nullable columns
are often null, rows are duplicated, and the corrupted messages are synthetic.
"""

from __future__ import annotations

import json
from random import Random

from tests.support import (
    at,
    make_delivery,
    make_envelope,
    make_payload,
    make_siri_response,
    make_visit,
)

DAY = 86400

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    "\\N",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\n",
    "#not a comment",
    "null",
    "é",
    "é",
    "￮",
    "\U0001f686",
]
INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "2020-03-22T16:00:00Z",
    "2020-03-22T16:00:00.000+01:00",
    " 2020-03-22T16:00:00.000Z",
    "2020-03-22T16:00:00.000Z\n",
    "2020-03-22 16:00:00.000Z",
    "2020-02-30T16:00:00.000Z",
    "2020-03-22T24:00:00.000Z",
    "2020-03-22T16:60:00.000Z",
    "2020-03-22T16:00:60.000Z",
    "٢020-03-22T16:00:00.000Z",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "<html>down</html>",
    "[]",
    "null",
    '"text"',
    "{'data': []}",
]
PAYLOADS_WITHOUT_VISITS = [
    "{}",
    '{"data":null}',
    '{"data":[]}',
    '{"data":"soon"}',
    '{"Data":[{}]}',
]

_STOPS = ["hub", "s1", "s2", "s3", "s4", "s5", "s6", "s7", "s8", "", "￮", "\U0001f686"]


def _generate_journey_visits(rng: Random, journey_index: int) -> list[dict]:
    def maybe_replace(value, replacement=None, probability=0.06):
        return replacement if rng.random() < probability else value

    def make_noisy_time(seconds: int, null_probability: float):
        value = maybe_replace(
            seconds + rng.choice([0, 0, 0.999]), rng.choice(INVALID_TIMESTAMPS), 0.04
        )
        return maybe_replace(value, probability=null_probability)

    start = rng.choice([-2 * DAY, -DAY, -57600 - 600, 0, 0, 0]) + 300 * rng.randint(
        -3, 7
    )
    route = [stop for stop in _STOPS if rng.random() < 0.6][:: rng.choice([1, -1])]
    if journey_index % 15 == 14:
        route = [
            f"island{journey_index}-{position}" for position in range(journey_index % 4)
        ]
    line = rng.choice(["l1", "l1", "l2", "l3"])
    delay = rng.choice([-60, 0, 120, 300])
    rows = []
    is_cancelled = rng.random() < 0.1
    for order, stop in enumerate(route, 1):
        aimed = start + 120 * order
        for _ in range(rng.randint(1, 4)):
            delay = maybe_replace(
                delay, rng.choice([0, 60, 119, 120, 299, 300, 600, 3600]), 0.15
            )
            sent = start + maybe_replace(
                300 * rng.randint(-4, 4), rng.choice([DAY, DAY + 1200]), 0.02
            )
            sent += rng.choice([0, 0, 0, 1e-6, -1e-6])
            status = rng.choice(["ON_TIME"] * 9 + [None, "Cancelled", " CANCELLED"])
            name = stop[-2:].replace("2", "1")
            rows.append(
                make_visit(
                    maybe_replace(f"j{journey_index}", rng.choice([None, ""]), 0.04),
                    maybe_replace(stop, probability=0.03),
                    sent,
                    visit_id=rng.getrandbits(40),
                    arrived_at=at(sent + rng.choice([0, 0, 1e-6, 300, 7200])),
                    line_ref=maybe_replace(line, rng.choice([None, "l2"])),
                    operator_ref=maybe_replace(f"o{journey_index % 2}"),
                    train_number=maybe_replace(str(journey_index % 3)),
                    stop_name=maybe_replace(
                        name, rng.choice([None, *EDGE_CASE_TEXTS]), 0.15
                    ),
                    destination_ref=maybe_replace(
                        "end", [None, "s4"][journey_index % 2]
                    ),
                    destination=maybe_replace(
                        "END", rng.choice([None, *EDGE_CASE_TEXTS])
                    ),
                    call_order=maybe_replace(order, rng.choice([None, order - 1])),
                    aimed_arrival=make_noisy_time(
                        aimed - rng.choice([0, 60, 60, 120]), 0.1
                    ),
                    expected_arrival=make_noisy_time(
                        aimed + delay - rng.choice([-60, 0, 60]), 0.3
                    ),
                    aimed_departure=make_noisy_time(
                        maybe_replace(aimed, aimed - 120, 0.15), 0.1
                    ),
                    expected_departure=make_noisy_time(aimed + delay, 0.25),
                    arrival_status="CANCELLED" if is_cancelled else status,
                    platform=rng.choice(["1", "1", "1", "2", "", None]),
                    vehicle_at_stop=rng.choice([False, False, True, None]),
                    recorded_at=make_noisy_time(
                        int(sent) - rng.choice([-5, 0, 600, 601]), 0.1
                    ),
                )
            )
    return rows


def _make_overlapping_visits() -> list[dict]:
    """Build visits with identical, nested, adjacent and overlapping dwell intervals."""
    intervals = [
        (0, 300),
        (0, 300),
        (60, 120),
        (180, 240),
        (300, 360),
        (330, 400),
        (350, 350),
    ]
    return [
        make_visit(
            f"crowd{index}",
            "hub",
            platform="9",
            expected_arrival=start,
            expected_departure=end,
        )
        for index, (start, end) in enumerate(intervals)
    ]


def _generate_response(rng: Random, visits: list[dict]) -> dict:
    def sample_visit() -> dict | None:
        name_override = rng.choice(
            [{}] * 8 + [{"stop_name": []}, {"stop_name": ["A", None, "A"]}]
        )
        destination_override = rng.choice(
            [{}] * 8 + [{"destination": []}, {"destination": ["X", "Y"]}]
        )
        return (
            rng.choice(visits) | name_override | destination_override
            if rng.random() < 0.95
            else None
        )

    def generate_delivery() -> dict | None:
        delivery = make_delivery(
            *(sample_visit() for _ in range(rng.choice([0, 1, 1, 5, 9])))
        )
        return rng.choice(
            [delivery] * 5 + [None, {"Error": {"Codes": [[1, None], [2.5], []]}}]
        )

    response = make_siri_response(
        *(generate_delivery() for _ in range(rng.randint(0, 2)))
    )
    return rng.choice([response] * 8 + [{"message": "busy"}, {}])


def _serialize_or_corrupt(rng: Random, document: dict) -> str | None:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    corrupted = [
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        f"{text},{text}",
        f"[{text}]",
    ]
    return (
        rng.choice(corrupted + INVALID_PAYLOADS + PAYLOADS_WITHOUT_VISITS)
        if rng.random() < 0.2
        else f" {text}\n"
    )


def _generate_envelopes(rng: Random, visits: list[dict]) -> list[dict]:
    rows = []
    for _ in range(260):
        sent = rng.choice(
            [-DAY, -7200, -3600, -1800, -900, 0, 900, 1200, 1800, 2400, 2400]
        )
        sent += rng.choice([0, 0, -1e-6, 1e-6, 9.9999, 10, 60])
        data = [
            rng.choice([None, *[_generate_response(rng, visits)] * 9])
            for _ in range(rng.randint(1, 3))
        ]
        rows.append(
            make_envelope(
                _serialize_or_corrupt(rng, {"data": data}),
                sent,
                message_id=rng.getrandbits(40),
                feed=rng.choice(["l1", "l2", "", None, f"rare{rng.randint(1, 9)}"]),
                arrived_at=at(sent + rng.choice([0, 0, 0, 600, 3000, 9000])),
            )
        )
    return rows


def _generate_stop_responses(rng: Random, visits: list[dict]) -> list[dict]:
    return [
        {
            "response_id": response_id,
            "round_id": rng.randint(1, 14),
            "feed": rng.choice(["l1", "l1", "l2", "unlisted"]),
            "stop_ref": rng.choice(_STOPS),
            "attempt": rng.choice([1, 1, 2]),
            "fetched_at": at(rng.choice([-3600, -3600, -1e-6, -1e-6, -5.5, 0])),
            "http_status": rng.choice([200, 200, 200, 200, 401, 502, None]),
            "body": _serialize_or_corrupt(rng, _generate_response(rng, visits)),
        }
        for response_id in rng.sample(range(10_000), 320)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    visits = [
        row
        for journey_index in range(60)
        for row in _generate_journey_visits(rng, journey_index)
    ]
    messages = _generate_envelopes(rng, visits)
    stops = [
        {"stop_ref": stop, "feed": feed, "list_position": rng.randint(1, 6)}
        for feed in ("l1", "l2", "idle")
        for stop in [*rng.choices(_STOPS, k=9), "never served", "island14-0"]
    ]
    shuffled = rng.sample(visits + rng.choices(visits, k=150), len(visits) + 150)
    return {
        "stop_visits": shuffled + _make_overlapping_visits(),
        "envelopes": messages + rng.choices(messages, k=30),
        "stop_responses": _generate_stop_responses(rng, visits),
        "monitored_stops": stops,
        "schema_templates": [
            {"template_name": "standard", "document": make_payload(make_visit(delay=5))}
        ],
    }
