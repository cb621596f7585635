"""Small edge-case input tables with many nulls, ties, duplicates, boundary values and malformed strings.

All values are synthetic, including the deliberately corrupted timestamps and JSON bodies.
"""

import math
import random
import shutil
from datetime import timedelta
from pathlib import Path

from clickgrove.sources.small import from_rows
from clickgrove.sources.tables import (
    BIOPSY_FEATURES,
    FLOWER_MEASUREMENTS,
    SCHEMAS,
    SESSION_FEATURES,
)
from tests.support import utc

NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
SOURCES = [
    None,
    "",
    "Smart TV",
    "Smart_TV",
    "smart tv",
    "Phone App ",
    "Kiosk (v=2)",
    "a.b`c",
    "Ω",
    "🎬",
    "￮",
]
ACTIONS = [
    None,
    "",
    "playback",
    "Playback",
    "playback ",
    "search",
    "movieDetails",
    "browseTitles",
    "postPlay",
]
URLS = [
    None,
    "",
    "u1",
    " u1",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "cr\rhere",
    "#u",
    '"',
    "null",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025",
    "2025-02-30 10:00:00",
    "2025-01-01 25:00:00",
    "2025-1-1 1:00:00",
    "21:04:55",
]

PARSABLE_BODIES = [
    '[{"user_id": 1, "category": "games", "value": 42}]',
    '[{"value": 1, "user_id": 2, "category": "Games", "app": {"tags": ["a"]}}, {"user_id": 1}, {}]',
    ' {"user_id": 3, "category": "decoraci\\u00f3n", "value": -7} ',
    '[{"user_id": "1", "category": 5, "value": "lots"}, {"user_id": 2, "category": null, "value": 2.5}]',
    '[{"user_id": 5000000000, "category": {"a": [1, true]}, "value": 5000000000}]',
    '[{"user_id": [1], "category": "", "value": true}, {"USER_ID": 1, "category": "say \\"hi\\"", "value": 1e2}]',
    '[{"user_id": 1, "category": "games", "value": 2147483647}, {"user_id": 1, "value": -2147483648}]',
    "[]",
    "",
    "  ",
]
MALFORMED_BODIES = [
    '[{"user_id": 1, "category": "ga',
    '[{"user_id": 1, "value": "x"}, {"user_id": 2',
    '[{"user_id": 1}] trailing',
    '[{"user_id": 1}]]',
    '{"user_id": 1}, {"user_id": 2}',
    '[{"user_id": 1}, 5]',
    '[{"user_id": 1}, null]',
    "[{'user_id': 1}]",
    "null",
    "42",
    "not json",
]

REQUEST_VALUES = [
    "0",
    "10",
    "4.25",
    "5e-1",
    '" 4.25 "',
    "-0.1",
    "10.01",
    "null",
    '"4,5"',
    '"NaN"',
    "true",
    "[1]",
    '""',
]
MALFORMED_REQUESTS = [
    None,
    "",
    "{}",
    "null",
    "[1, 2, 3, 4]",
    '{"sepal_length": 5',
    '{"sepal_length": 5} x',
    "[{}]",
]


def write_edge_case_tables(spark, output_dir: Path, forest_trees_path: Path) -> None:
    rng = random.Random(7)
    for name, generate_rows in _ROW_GENERATORS.items():
        rows = list(generate_rows(rng))
        from_rows(spark, rows, SCHEMAS[name]).repartition(3).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    shutil.copy(forest_trees_path, output_dir)


def _clicks(chance):
    for profile in [None, "", "a", "A", "a ", "a_1", "Straße"] + ["busy"] * 5:
        ts = utc("2025-01-31 20:00:00")
        for _ in range(50):
            ts += timedelta(
                seconds=chance.choice(
                    [0, 0, 0.5, 1, 299, 300, 900, 1799.5, 1800, 1800.5, 1801, 9000]
                )
            )
            ts_variants = [
                f"{ts:%Y-%m-%d %H:%M:%S.%f}",
                f" {ts:%Y-%m-%dT%H:%M:%S.%f}999Z ",
                f"{ts - timedelta(hours=3):%Y-%m-%dT%H:%M:%S.%f}-03:00",
            ]
            raw_ts = chance.choice(
                INVALID_TIMESTAMPS if chance.random() < 0.1 else ts_variants
            )
            click = (
                profile,
                chance.choice(SOURCES),
                chance.choice(ACTIONS),
                None,
                chance.choice(URLS),
                raw_ts,
            )
            yield from [
                (*click, chance.choice([1, 2, 5]))
                for _ in range(chance.choice([1, 1, 3]))
            ]
    yield None, None, None, None, None, None, 7


def _scored_sessions(chance):
    for score_id in range(-5, 450):
        snapshot = chance.choice(["reference", "current", "current", "Current"])
        features = [chance.randrange(3 + 4 * i) for i in range(len(SESSION_FEATURES))]
        if chance.random() < 0.1:
            features[chance.randrange(len(features))] = None
        start_time = utc("2024-12-01 22:00:00") + timedelta(
            hours=chance.choice([0, 1.99, 2, 30, 170])
        )
        labels = chance.choices([0, 1, None, 2], [8, 8, 1, 1], k=2)
        proba = chance.choice(
            [
                *NULL_AND_NON_FINITE,
                0.0,
                0.5,
                0.5,
                1.0,
                *(chance.random() for _ in range(9)),
            ]
        )
        run = chance.choices(["old", "Old", "rare"], [50, 50, 1])[0]
        yield score_id * 2**33, snapshot, run, start_time, *features, chance.choice(
            SOURCES
        ), *labels, proba


def _tuning_runs(chance):
    for run_id in range(250):
        start_time = utc("2025-01-01") + timedelta(hours=chance.randrange(2))
        status = chance.choice(["FINISHED"] * 4 + ["finished", "KILLED"])
        parameters = [chance.choice([None, 1, 2, 3]) for _ in range(4)]
        metrics = [
            chance.choice([*NULL_AND_NON_FINITE, 0.7, 0.7, 0.8, 0.9, 0.75])
            for _ in range(3)
        ]
        search_id = chance.choice([1, chance.randrange(50)])
        yield run_id, search_id, chance.randrange(
            9
        ), start_time, status, *parameters, *metrics


def _sale_events(chance):
    for _ in range(400):
        event_time = utc("2025-03-14 22:00:00") + timedelta(
            seconds=30 * chance.randrange(120)
        )
        arrival_time = event_time + timedelta(
            seconds=chance.choice([-3600, -1, 0, 1, 5, 599, 600, 630, 659, 660, 4000])
        )
        amount = chance.choice([None, None, -5, 0, 7, 7, 3_000_000_000])
        user_and_product = chance.choices([None, 1, 1, 2, 3], k=2)
        sale = (
            chance.randrange(300),
            chance.choice([None] + [event_time] * 20),
            *user_and_product,
        )
        yield from [(*sale, amount, arrival_time)] * chance.choice([1, 1, 2])


def _json_drops(chance):
    for drop_id, body in enumerate((PARSABLE_BODIES + MALFORMED_BODIES) * 4):
        yield drop_id, utc("2025-03-14 22:00:00") + timedelta(
            seconds=30 * chance.randrange(130)
        ), body


def _feature_writes(chance):
    texts = [None, "", " pad ", "é" * 100, "🎬" * 100, "z"]
    invalid_rows = {1: (None, 1, "x"), 3: (1, 1, "x"), 8: (77, 1, "x" * 100 + " ")}
    for batch_no in [1, 2, 3, 5, 8, 13]:
        for customer_id in [1, *chance.sample(range(3, 30), 12)]:
            yield customer_id, chance.choice([None, -1, 5, 2**40]), chance.choice(
                texts
            ), batch_no
        if batch_no in invalid_rows:
            yield from [(*invalid_rows[batch_no], batch_no)] * (
                2 if batch_no == 1 else 1
            )


def _trips(chance):
    timestamps = [
        None,
        *map(
            utc,
            [
                "2024-12-31 23:59:59.999999",
                "2025-01-01",
                "2025-03-09 05:45:00",
                "2026-01-01",
            ],
        ),
    ]
    timestamps += [utc("2025-11-02 03:45:00"), utc("2025-11-02 04:45:00")]
    zip_codes = [None, 10001, 10001, 10002, 10003, 10004, 10006, 10009]
    for _ in range(900):
        distance = chance.choice(
            [
                *NULL_AND_NON_FINITE,
                -1.0,
                0.0,
                1.99,
                2.0,
                2.0,
                5.0,
                5.01,
                5.01,
                10.0,
                10.0,
                10.01,
            ]
        )
        fare = chance.choice(
            [*NULL_AND_NON_FINITE, -3.0, 0.0, 15.0, 15.01, 20.0, 20.0, 33.3, 99.5]
        )
        yield *chance.choices(timestamps, k=2), distance, fare, *chance.choices(
            zip_codes, k=2
        )
    yield from [(None, None, 3.0, 0.1, 10010, None)] * 3
    yield None, None, None, math.nan, 10011, None


def _zip_areas(_chance):
    codes = [
        "10001",
        "10001",
        " 010002 ",
        "+10003",
        "10003.0",
        "10004\n",
        "١٠٠٠٤",
        "9" * 25,
        "pending",
        "",
        None,
    ]
    return [*((code, f"Area {i % 3}") for i, code in enumerate(codes)), ("10002", None)]


def _flower_samples(chance):
    for sample_id in range(150):
        measurements = [
            chance.choice([*NULL_AND_NON_FINITE] + [chance.uniform(0, 7)] * 40)
            for _ in FLOWER_MEASUREMENTS
        ]
        yield sample_id, *measurements, chance.choice([0, 0, 1, 1, 3, None])


def _flower_requests(chance):
    def make_request_body():
        values = [
            chance.choice(REQUEST_VALUES[:5] * 6 + REQUEST_VALUES)
            for _ in FLOWER_MEASUREMENTS
        ]
        names = [
            chance.choice([name] * 20 + [name.upper()]) for name in FLOWER_MEASUREMENTS
        ]
        return (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in zip(names, values))
            + ', "note": {}}'
        )

    for request_id, body in enumerate(
        [*MALFORMED_REQUESTS, *(make_request_body() for _ in range(120))]
    ):
        yield from [(request_id, utc("2025-05-05"), body)] * chance.choice([1, 1, 2])


def _biopsy_samples(chance):
    for sample_id in range(210):
        values = [
            chance.choice([0.0, 0.1, 0.1, 15.0, 900.0, chance.uniform(0, 30)])
            for _ in BIOPSY_FEATURES
        ]
        if sample_id % 5 == 0:
            values[chance.randrange(len(values))] = chance.choice(NULL_AND_NON_FINITE)
        yield sample_id * 2**32, *values, chance.choice([0, 1, 1, None])


def _readings(_chance):
    ts = utc("2024-01-01").replace(tzinfo=None)
    return [
        (1, ts, None, "view", value, None)
        for value in [*NULL_AND_NON_FINITE, 25.0, 25.01, 25.01]
    ]


_ROW_GENERATORS = {
    "clickstream": _clicks,
    "scored_sessions": _scored_sessions,
    "tuning_runs": _tuning_runs,
    "sale_events": _sale_events,
    "json_drops": _json_drops,
    "customer_feature_writes": _feature_writes,
    "taxi_trips": _trips,
    "zip_areas": _zip_areas,
    "flower_samples": _flower_samples,
    "flower_requests": _flower_requests,
    "biopsy_samples": _biopsy_samples,
    "events": _readings,
}
