"""Insert-only loading from the feed and from incoming batch files, and incremental refresh of the feed summary."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.frames import project
from farelens.functions.trip import IS_LOADABLE, IS_VALID
from farelens.operators import merge
from farelens.plans.file_loading import load_files
from farelens.plans.loading import insert_new_trips
from farelens.plans.marts import refresh_summary_days, get_affected_days
from farelens.sources.key_index import read_matching_partitions
from farelens.sources.warehouse import RawTable, Table
from farelens.streaming.batches import for_each_batch

LEDGER_SCHEMA = {
    "batch_id": "bigint",
    "data_lines": "bigint",
    "outcome": "string",
    "staged_rows": "bigint",
    "inserted_rows": "bigint",
}


def load_feed(feed_df: DataFrame, target: RawTable) -> DataStreamWriter:
    """Insert the first loadable message for each new trip key. Loadable messages without a key are inserted once."""
    return for_each_batch(
        feed_df.filter(IS_LOADABLE),
        lambda batch_df, _: insert_messages(batch_df, target),
    )


def summarize_feed(
    feed_df: DataFrame, trips: RawTable, summary: Table
) -> DataStreamWriter:
    """Incrementally refresh the date-partitioned hourly summary. Trips count toward their start hour, even if late.

    The first valid message per key is stored in ``trips``, from which each micro-batch's dates are recomputed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        insert_messages(batch_df, trips)
        refresh_summary_days(trips, summary, get_affected_days(batch_df))

    return for_each_batch(feed_df.filter(IS_VALID), process_batch)


def load_arriving_files(
    lines_df: DataFrame, target: RawTable, ledger: Table
) -> DataStreamWriter:
    """Validate and merge whole batch files as they arrive, recording one ledger entry per file.

    The reasons for rejections and warnings are stored in the target's companion grades table.
    """
    ledger.create(LEDGER_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries_df = _build_ledger_entries(load_files(batch_df, target))
        ledger.append(
            entries_df.join(
                ledger.read().select("batch_id"), "batch_id", "left_anti"
            ).hint("rebalance")
        )

    return for_each_batch(lines_df, process_batch)


def insert_messages(batch_df: DataFrame, target: RawTable) -> None:
    """Insert a micro-batch's new trips, using the key index to read only the matching date partitions."""
    batch_rows = batch_df.count()
    existing_df = read_matching_partitions(
        target, batch_df, merge.identity(merge.FEED_CHANNEL), batch_rows
    )
    insert_new_trips(
        target, batch_df, existing_df, merge.FEED_CHANNEL, batch_rows, exactly_once=True
    )


def _build_ledger_entries(grades_df: DataFrame) -> DataFrame:
    return project(
        grades_df,
        "batch_id",
        "data_lines",
        "inserted_rows",
        outcome="if(verdict = 'fail', 'rejected', 'loaded')",
        staged_rows="if(verdict = 'fail', 0, data_lines - duplicate_rows)",
    )
