"""Synthetic edge-case tables: a hot key, nulls in any column, duplicates, boundary timestamps and adversarial text."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np

from tests import plain_forest
from tests.building import (
    at,
    make_batch_file,
    csv_line,
    make_message,
    trip,
    write_tables,
)

START_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    at("01-01 00:00"),
    at("02-28 23:45"),
    at("03-01 00:00"),
    at("03-03 23:59:59.999999"),
    at("03-04 00:00"),
    at("03-12 02:30"),
    at("03-31 23:59:59.000001"),
    at("06-30 12:00"),
    at("07-01 23:59:59.5"),
    at("07-02 00:00"),
]
COMPANIES = [
    "A",
    "a",
    " A",
    "",
    "NA",
    'say "hi", \\',
    "two\nlines",
    "carriage\rreturn",
    "both\r\n",
    "#",
    "～",
    "🚕",
]

# Field overrides that each produce a deliberately malformed CSV line.
MALFORMED_FIELDS = [
    {"fare": "$5"},
    {"fare": "1e3"},
    {"fare": " 5"},
    {"fare": "5."},
    {"fare": "5\n"},
    {"tips": "٣"},
    {"trip_seconds": "600.5"},
    {"trip_seconds": "NaN"},
    {"trip_seconds": "1" * 19},
    {"trip_start_timestamp": "2023-02-29 10:00:00", "fare": "x"},
    {"trip_end_timestamp": "2023-03-01 24:00:00"},
    {"trip_end_timestamp": "2023-03-01 10:00:60"},
    {"trip_end_timestamp": "2023-03-01 10:00:00+01:00"},
    {"trip_end_timestamp": "2023-03-01 10:00:00.1234567"},
    {"company": "a,b"},
    {"company": 'a"b'},
    {"company": '"open'},
    {"company": '"shut" '},
]
UNUSUAL_FIELDS = [
    {"company": '""', "tips": "NaN"},
    {"fare": '"12.50"', "trip_seconds": "9" * 18 + ".0"},
    {"trip_start_timestamp": "2023-03-12 02:30:00.25+00:00", "trip_seconds": "-007"},
    {"company": '"' + 'long, ""quoted"" ' * 5000 + '"'},
    {"unique_key": '""""', "taxi_id": '","'},
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    source_rows = _trips(rng, 900)
    raw_rows = rng.sample(source_rows, 150) + _trips(rng, 250)
    # Corrections move these trips to another date, emptying their partitions, including the null-date partition.
    raw_rows = [row for row in raw_rows if row["trip_start_timestamp"]]
    raw_rows += [trip("lone", "02-02 10:00"), trip("undated", None)]
    feed_rows = _generate_feed(rng) + [
        make_message(-1, "03-02 00:00", "lone"),
        make_message(-2, "03-20 00:00", "undated"),
    ]
    return write_tables(
        output_dir,
        taxi_trips=source_rows,
        raw_taxi_trips=raw_rows,
        trip_feed=feed_rows,
        trip_batch_lines=_generate_batch_lines(rng),
        forest_nodes=_generate_forests(rng),
    )


def _trips(rng: Random, count: int, null_rate: float = 0.04) -> list[dict]:
    rows = []
    while len(rows) < count:
        start = rng.choice(START_TIMESTAMPS)
        fare = rng.choice([0, -350, 99999, *rng.sample(range(300, 4000), 40)]) / 100
        row = {
            "unique_key": rng.choice(
                ["0" * 40] * 5 + [None, "", "K1 "] + [f"k{rng.randrange(400)}"] * 7
            ),
            "taxi_id": rng.choice(["", "cab", "cab", "CAB", f"cab{rng.randrange(20)}"]),
            "trip_start_timestamp": start,
            "trip_end_timestamp": start + timedelta(minutes=rng.choice([-15, 0, 15])),
            "trip_seconds": rng.choice([0, 7, 86000, *rng.sample(range(60, 3000), 30)]),
            "trip_miles": rng.choice(
                [0, -100, 1, 90000, *rng.sample(range(20, 2000), 40)]
            )
            / 100,
            "pickup_community_area": rng.choice([8.0, 8.0, 77.0]),
            "dropoff_community_area": rng.choice(
                [8.0] * 9 + [float(rng.randrange(1, 78))]
            ),
            "fare": fare,
            "tips": rng.choice([0.0, 0.01, 1.0, 2.35]),
            "tolls": 0.0,
            "extras": rng.choice([0.0, 1.5]),
            "trip_total": round(fare + rng.choice([0, 0.4]), 2),
            "payment_type": rng.choice(["Cash", "Cash", "Cash ", "Dispute", "dispute"]),
            "company": rng.choice(["A"] * 6 + COMPANIES),
        }
        row_with_nulls = {
            name: None if rng.random() < null_rate else value
            for name, value in row.items()
        }
        rows += [row_with_nulls] * rng.choice([1] * 9 + [3])
    return rows


def _generate_feed(rng: Random) -> list[dict]:
    day = timedelta(days=1)
    intervals = [timedelta(0)] * 30 + [timedelta(minutes=15)] * 20
    intervals += [
        day + timedelta(microseconds=999_999),
        day + timedelta(seconds=1),
        3 * day,
    ]
    publish_time, messages = at("03-01 00:00"), []
    trips = _trips(rng, 300)
    for message_id, row in zip(
        rng.sample(range(2**60, 2**60 + 1000), len(trips)), trips
    ):
        publish_time += rng.choice(intervals)
        messages += [
            {"message_id": message_id, "publish_time": publish_time} | row
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(messages)
    return messages + [make_message(0, "03-12 02:30", None, "03-12 01:20")] * 150


def _generate_batch_lines(rng: Random) -> list[dict]:
    def generate_valid_lines(count: int) -> list[str]:
        return [
            csv_line(row)
            for row in _trips(rng, count, 0)
            if row["fare"] > 0 and row["trip_miles"] > 0
        ]

    files = [
        generate_valid_lines(60),
        [],
        [
            *generate_valid_lines(5),
            "",
            "cut,off",
            *(csv_line(trip("broken"), **fields) for fields in MALFORMED_FIELDS),
        ],
        [
            csv_line(trip(f"unusual{index}"), **fields)
            for index, fields in enumerate(UNUSUAL_FIELDS)
        ],
        [csv_line(row) for row in _trips(rng, 40)],
        [csv_line(trip("no fare"), fare="NaN")],
        generate_valid_lines(60),
        generate_valid_lines(60),
    ]
    return [
        row
        for index, lines in enumerate(files)
        for row in make_batch_file(2**60 + index * 1000, lines)
    ]


def _generate_forests(rng: Random) -> list[dict]:
    """Generate three forest versions of different sizes.

    None splits on the third feature, and the latest version includes a single-leaf tree.
    """
    points = np.random.default_rng(7).normal(
        [0, 0, 0, 0, 0, 12, 4], [0.3, 0.3, 0, 0.3, 0.3, 7, 2], (2000, 7)
    )
    single_leaf_tree = {1: (-1, 0.0, 256)}
    forests = {
        3: [single_leaf_tree],
        9: [plain_forest.build_tree(points, rng) for _ in range(3)],
        10: [
            *(plain_forest.build_tree(points, rng) for _ in range(29)),
            single_leaf_tree,
        ],
    }
    return [
        row
        for version, trees in forests.items()
        for row in plain_forest.trees_to_rows(trees, version)
    ]
