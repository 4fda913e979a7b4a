"""Tests for tables, views, scratch storage and CSV files."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from farelens.plans.compaction import compact_days
from farelens.sources import csv, scratch
from farelens.sources.rewrite import PartitionRewrite
from farelens.sources.splits import spread
from farelens.sources.warehouse import Warehouse
from tests.building import (
    configured,
    list_data_files,
    make_dated_trips_df,
    make_df,
    trip,
    values,
)

FIRST, SECOND = date(2023, 3, 1), date(2023, 3, 2)


def test_raw_table_is_partitioned_by_trip_date(spark, warehouse):
    table = warehouse.raw_trips()
    table.append(
        make_dated_trips_df(spark, trip("a"), trip("b", "03-02 08:00"), trip("c", None))
    )
    partition_dirs = {file.parent.name for file in list_data_files(table.location)}
    assert partition_dirs == {
        "trip_date=2023-03-01",
        "trip_date=2023-03-02",
        "trip_date=__HIVE_DEFAULT_PARTITION__",
    }
    assert values(table.read(), "unique_key", "trip_date") == [
        ("a", FIRST),
        ("b", SECOND),
        ("c", None),
    ]


def test_replace_partitions_preserves_other_partitions_and_replace_drops_them(
    spark, warehouse
):
    table = warehouse.table("trips", partition_by="trip_date")
    table.replace(make_dated_trips_df(spark, trip("a"), trip("b", "03-02 08:00")))
    table.replace_partitions(make_dated_trips_df(spark, trip("c")))
    assert values(table.read(), "unique_key") == ["b", "c"]
    assert values(
        table.replace(make_dated_trips_df(spark, trip("d"))), "unique_key"
    ) == ["d"]


def test_schema_change_requires_full_replace(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(AnalysisException, match="INCOMPATIBLE_DATA_FOR_TABLE"):
        table.append(spark.range(1).selectExpr("string(id)"))
    assert table.replace(spark.range(1).selectExpr("'x' AS name")).dtypes == [
        ("name", "string")
    ]


def test_new_catalog_entry_reads_existing_files(spark, warehouse):
    warehouse.raw_trips().append(make_dated_trips_df(spark, trip("a")))
    warehouse.table("numbers").replace(spark.range(3))
    reopened = Warehouse.open(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert values(reopened.raw_trips().read(), "unique_key") == ["a"]
    assert values(reopened.table("numbers").read()) == [0, 1, 2]


def test_interrupted_rewrite_recovers_from_staged_data(spark, warehouse):
    table = warehouse.raw_trips()
    table.append(
        make_dated_trips_df(
            spark,
            trip("a"),
            trip("b"),
            trip("c", "03-02 08:00"),
            trip("d", "03-03 08:00"),
        )
    )
    PartitionRewrite.of(table).prepare(
        [FIRST, SECOND], table.read().filter("unique_key = 'a'")
    )
    table.clear_days([FIRST])

    PartitionRewrite.of(table).finish()
    assert values(table.read(), "unique_key") == ["a", "d"]


def test_compaction_merges_small_partition_into_one_file(spark, warehouse):
    table = warehouse.raw_trips()
    for key in "aab":
        table.append(make_dated_trips_df(spark, trip(key)))
    compact_days(table, [FIRST, SECOND])
    assert (
        len(list_data_files(table.location)),
        values(table.read(), "unique_key"),
    ) == (1, ["a", "a", "b"])


def test_compaction_skips_single_file_partitions(spark, warehouse):
    table = warehouse.raw_trips()
    table.append(make_dated_trips_df(spark, trip("a"), trip("b", "03-02 08:00")))
    table.append(make_dated_trips_df(spark, trip("c")))
    files_before = list_data_files(table.location)
    compact_days(table, [FIRST, SECOND])
    assert [
        file.parent.name for file in files_before & list_data_files(table.location)
    ] == ["trip_date=2023-03-02"]
    assert values(table.read(), "unique_key") == ["a", "b", "c"]


@pytest.mark.parametrize("rows_per_group", [40_000, 1000])
def test_scan_is_repartitioned_only_when_row_groups_limit_parallelism(
    spark, tmp_path, rows_per_group
):
    path = tmp_path / "numbers.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    pq.write_table(
        pa.table({"number": range(40_000)}), path, row_group_size=rows_per_group
    )
    with configured(spark, "spark.sql.files.openCostInBytes", "1"):
        scan_df = spark.read.parquet(str(path))
        result_df = spread(scan_df)
        assert values(result_df) == list(range(40_000))
        assert (
            max(Counter(values(result_df, "spark_partition_id()")).values())
            <= 2 * 40_000 / num_cores
        )
    assert (result_df is scan_df) == (rows_per_group <= 2 * 40_000 / num_cores)


def test_staged_data_is_written_under_checkpoint_root_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(5)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 5
    checkpoint_root = urlparse(scratch.get_checkpoint_root(spark)).path
    assert all(
        file.is_relative_to(checkpoint_root) and not file.exists() for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    before_df = scratch.materialize(spark.range(1))
    with scratch.scope(spark):
        scoped_files = scratch.materialize(spark.range(2)).inputFiles()
    after_df = scratch.materialize(spark.range(3))
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert (before_df.count(), after_df.count()) == (1, 3)


def test_local_mode_uses_temp_dir_only_when_checkpoint_dir_is_unset(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert (scratch.get_checkpoint_root(configured_session), checkpoint_dirs) == (
        "/shared",
        [None],
    )
    assert (
        Path(
            scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
        ).parent
        == tmp_path
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_overwrites_previous_batch_and_round_trips(spark, tmp_path):
    edge_case_strings = [
        " padded ",
        'quote " comma ,',
        "back\\slash\\",
        "line\nbreak",
        "\r",
        "\r\n",
        "NA",
        "null",
        "#",
        '""',
        "\t",
    ]
    trips = [
        trip(text, "03-12 02:30:00.000001", company=text, fare=1e-7, tips=0.1 + 0.2)
        for text in edge_case_strings
    ]
    (tmp_path / "notes.txt").touch()
    csv.export_batch(make_df(spark, [trip("earlier")]), str(tmp_path))
    export_path = csv.export_batch(make_df(spark, trips), str(tmp_path))
    assert values(csv.read_csv(spark, export_path)) == values(make_df(spark, trips))
    assert (tmp_path / "notes.txt").exists()


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    # The fare in this test file is deliberately malformed.
    (tmp_path / "batch.csv").write_text("unique_key,fare\na,ten\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv.read_csv(
            spark, str(tmp_path), {"unique_key": "string", "fare": "double"}
        ).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "batch.csv").write_text("unique_key,fare\na,1.5\nb,\n")
    assert values(csv.read_csv(spark, str(tmp_path), layout=None)) == [
        ("a", 1.5),
        ("b", None),
    ]
