"""Deduplicate redelivered messages without keeping their ids in streaming state.

All deliveries of a message have the same publish time. Message tables are therefore partitioned by publish date, and
a micro-batch is compared only with rows in its own publish time range, regardless of how much history the table has.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project
from farelens.functions import temporal
from farelens.operators.dedup import first_per_key
from farelens.sources.rewrite import read_for_update
from farelens.sources.scratch import staged
from farelens.sources.warehouse import Table, Warehouse

_RECEIPT_SCHEMA = {
    "message_id": "bigint",
    "publish_time": "timestamp_ntz",
    "epoch": "bigint",
    "publish_date": "date",
}


@dataclass(frozen=True)
class Receipts:
    """A log of which micro-batch first processed each message, for jobs whose output does not record that.

    Lookups consider only earlier micro-batches, so a replay after a crash gets the same result as the first attempt.
    """

    table: Table

    @classmethod
    def beside(cls, output: Table) -> Self:
        """Return the receipt log of the job that writes ``output``. The log is tied to that job's checkpoint."""
        return cls(
            output.beside("receipts", partition_by="publish_date").create(
                _RECEIPT_SCHEMA
            )
        )

    def before(self, epoch: int, batch_df: DataFrame) -> DataFrame:
        """Return the distinct ``message_id`` values from earlier epochs within the batch's publish time range."""
        receipts_df = read_for_update(self.table).filter(
            f"epoch < {epoch} AND {_publish_range_predicate(batch_df)}"
        )
        return receipts_df.select("message_id").distinct()

    def record(self, epoch: int, messages_df: DataFrame) -> None:
        """Record the messages as processed by the given micro-batch."""
        self.table.append(
            _with_publish_date(
                project(messages_df, "message_id", "publish_time", epoch=f"{epoch}L")
            )
        )


def message_table(warehouse: Warehouse, name: str) -> Table:
    """Return a handle to a table with one row per message, partitioned by publish date."""
    return warehouse.table(name, partition_by="publish_date")


def deduplicate_messages(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per message. The result is partitioned by ``message_id``, ready to be joined on it."""
    return first_per_key(deliveries_df, ["message_id"], ["publish_time"])


def append_new_messages(deliveries_df: DataFrame, table: Table) -> None:
    """Deduplicate the messages and append those that are not already in the message table."""
    with staged(_with_publish_date(deliveries_df)) as incoming_df:
        existing_ids_df = (
            read_for_update(table.create(dict(incoming_df.dtypes)))
            .filter(_publish_range_predicate(incoming_df))
            .select("message_id")
        )
        table.append(
            deduplicate_messages(incoming_df).join(
                existing_ids_df, "message_id", "left_anti"
            )
        )


def _with_publish_date(messages_df: DataFrame) -> DataFrame:
    return project(messages_df, "*", publish_date=temporal.day("publish_time"))


def _publish_range_predicate(batch_df: DataFrame) -> str:
    min_time, max_time = aggregate(
        batch_df, first="min(publish_time)", last="max(publish_time)"
    ).first()
    if min_time is None:
        return "false"
    return (
        f"publish_date BETWEEN DATE '{min_time.date()}' AND DATE '{max_time.date()}' "
        f"AND publish_time BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}'"
    )
