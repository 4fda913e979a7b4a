"""Fuzz tests for batch line parsing and CSV export."""

import re
from datetime import datetime
from random import Random

from farelens.operators.batch_files import parse_lines
from farelens.schema import BATCH_LINE_SCHEMA, TRIP_SCHEMA
from farelens.sources import csv
from farelens.sources.batch_lines import read_batch_lines
from tests.building import make_batch_file, configured, csv_line, make_df, trip, values

EDGE_CASE_TOKENS = ['"', '""', "NaN", *'", \\\n\r\t\0\ufeff\u2028#🚕-.9e']


def reference_split_line(line: str) -> list[str]:
    fields, remainder = [], line + ","
    while remainder:
        if remainder.startswith('"'):
            field, remainder = remainder[1:].split('"', 1)
            while remainder.startswith('"'):
                continuation, remainder = remainder[1:].split('"', 1)
                field += '"' + continuation
            malformed, remainder = remainder.split(",", 1)
        else:
            field, remainder = remainder.split(",", 1)
            malformed = '"' in field
        if malformed:
            raise ValueError(line)
        fields.append(field)
    return fields


def reference_parse_value(text: str, data_type: str) -> object:
    if not text or (data_type, text) == ("double", "NaN"):
        return None
    pattern, convert = {
        "string": (".*", str),
        "double": (r"-?\d+(\.\d+)?", float),
        "bigint": (r"-?\d{1,18}(\.0)?", lambda value: int(value.removesuffix(".0"))),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(\+00:00)?",
            lambda value: datetime.fromisoformat(value.removesuffix("+00:00")),
        ),
    }[data_type]
    if not re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
        raise ValueError(text)
    return convert(text)


def reference_parse_line(line: str) -> dict:
    try:
        raw_fields = dict(zip(TRIP_SCHEMA, reference_split_line(line), strict=True))
    except ValueError:
        return {"status": "bad_shape", "bad_column": None}
    record = {"status": "sound", "bad_column": None}
    for column, data_type in TRIP_SCHEMA.items():
        try:
            record[column] = reference_parse_value(raw_fields[column], data_type)
        except ValueError:
            return {"status": "bad_value", "bad_column": column}
    return record


def test_parser_matches_reference_on_corrupted_lines(spark):
    # Synthetic lines, each deliberately corrupted at random positions.
    rng, lines = Random(4), []
    for _ in range(10_000):
        line = csv_line(
            trip("key", "02-28 23:45:10.5", company=rng.choice(["A", 'B, "C"', None]))
        )
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *EDGE_CASE_TOKENS])
                + line[pos + rng.choice([0, 1, 3]) :]
            )
        lines.append(line)

    parsed_df = parse_lines(
        make_df(spark, make_batch_file(1, lines), BATCH_LINE_SCHEMA).repartition(4)
    ).filter("line_no > 1")
    rows = parsed_df.toArrow().to_pylist()
    assert {row["status"] for row in rows} == {
        "sound",
        "bad_shape",
        "bad_value",
    } and len(rows) == len(lines)
    for row in rows:
        assert reference_parse_line(row["line_text"]).items() <= row.items()


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines_by_batch = {
        7: [f"line {i}" if i % 50 else "" for i in range(3000)],
        12: ["header only"],
    }
    for batch_id, lines in lines_by_batch.items():
        (tmp_path / f"2023-batch-{batch_id:03}.csv").write_text("\n".join(lines) + "\n")
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        actual = values(read_batch_lines(spark, str(tmp_path)))
    assert actual == [
        (batch_id, *line)
        for batch_id, lines in lines_by_batch.items()
        for line in enumerate(lines, start=1)
    ]


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(5)

    def generate_random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(1, 5)))

    trips_df = make_df(
        spark,
        [
            trip(
                generate_random_text(),
                taxi_id=generate_random_text(),
                company=generate_random_text(),
            )
            for _ in range(5000)
        ],
    )
    assert values(
        csv.read_csv(spark, csv.export_batch(trips_df, str(tmp_path)))
    ) == values(trips_df)
