"""Alert on fares that are outliers relative to their company's fare history.

A stateful function keyed by company would send a large company's whole micro-batch through one task. The micro-batch
is instead range-partitioned into ordered blocks of bounded size. Running moments are computed over the small number of
blocks, and each message combines them with the moments of the preceding messages in its own block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farelens.frames import aggregate, create_local_dataframe, over, project, union_all
from farelens.functions.numeric import double, zscore
from farelens.functions.trip import IS_VALID
from farelens.operators.joins import join_group_summary, pin
from farelens.operators.moments import (
    MOMENTS_SCHEMA,
    combine_moments,
    deviation,
    moment_exprs,
    with_running_moments,
)
from farelens.operators.zscores import OUTLIER_THRESHOLD
from farelens.schema import KEY_COLUMN
from farelens.sources.scratch import staged
from farelens.sources.warehouse import Table
from farelens.streaming.batches import for_each_batch
from farelens.streaming.messages import (
    Receipts,
    append_new_messages,
    deduplicate_messages,
)

_ORDER_COLUMNS = ("publish_time", "message_id")

# Cumulative fare moments per company.
_HISTORY_SCHEMA = {"company": "string"} | MOMENTS_SCHEMA


def alert_on_fares(
    feed_df: DataFrame, alerts: Table, threshold: float = OUTLIER_THRESHOLD
) -> DataStreamWriter:
    """Append valid messages whose absolute fare z-score exceeds ``threshold`` to the ``alerts`` message table.

    Each message is scored against earlier micro-batches and the messages that precede it in its own, ordered by publish
    time and message id. The history alternates between two companion tables of ``alerts``, so that a replayed
    micro-batch reads the same history as its first attempt.
    """
    receipt_log = Receipts.beside(alerts)
    history_tables = [
        alerts.beside(f"history_{parity}").create(_HISTORY_SCHEMA)
        for parity in ("even", "odd")
    ]

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        history_df = (
            history_tables[(epoch - 1) % 2].read()
            if epoch
            else create_local_dataframe(alerts.spark, [], _HISTORY_SCHEMA)
        )
        unseen_df = deduplicate_messages(batch_df).join(
            receipt_log.before(epoch, batch_df), "message_id", "left_anti"
        )
        with staged(_partition_into_blocks(unseen_df)) as messages_df:
            moments_df = pin(_compute_running_moments(messages_df, history_df))
            append_new_messages(
                _with_zscores(messages_df, moments_df).filter(
                    f"abs(fare_zscore) > {double(threshold)}"
                ),
                alerts,
            )
            latest_df = project(
                moments_df.filter("is_last"),
                "company",
                **{name: f"running_{name}" for name in MOMENTS_SCHEMA},
            )
            history_tables[epoch % 2].replace(latest_df.hint("rebalance"))
            receipt_log.record(epoch, messages_df)

    return for_each_batch(
        project(
            feed_df.filter(IS_VALID), *_ORDER_COLUMNS, KEY_COLUMN, "company", "fare"
        ),
        process_batch,
    )


def _partition_into_blocks(messages_df: DataFrame) -> DataFrame:
    return project(
        messages_df.repartitionByRange("company", *_ORDER_COLUMNS),
        "*",
        block="spark_partition_id()",
    )


def _compute_running_moments(
    messages_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute each company's cumulative moments including (``running_``) and excluding (``before_``) each block."""
    block_moments_df = aggregate(
        messages_df, "company", "block", **moment_exprs("fare")
    )
    running_df = with_running_moments(
        union_all([block_moments_df, project(history_df, "*", block="-1")]),
        ["company"],
        "block",
    )
    company_window = over(["company"], "block")
    lag_exprs = {
        f"before_{name}": f"lag(running_{name}) {company_window}"
        for name in MOMENTS_SCHEMA
    }
    return project(
        running_df, "*", **lag_exprs, is_last=f"lead(block) {company_window} IS NULL"
    )


def _with_zscores(messages_df: DataFrame, moments_df: DataFrame) -> DataFrame:
    block_keys = ["company", "block"]
    block_starts_df = project(
        moments_df, *block_keys, "size", *(f"before_{name}" for name in MOMENTS_SCHEMA)
    )
    preceding_window = over(
        block_keys,
        ", ".join(_ORDER_COLUMNS),
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    within_block_exprs = {
        f"within_{name}": expr
        for name, expr in moment_exprs("fare", preceding_window).items()
    }
    joined_df = project(
        join_group_summary(messages_df, block_starts_df, block_keys, weight="size"),
        "*",
        **within_block_exprs,
    )
    output_columns = ("message_id", "publish_time", KEY_COLUMN, "company", "fare")
    prior_moments_df = project(
        joined_df, *output_columns, **combine_moments("before_", "within_")
    )
    return project(
        prior_moments_df,
        *output_columns,
        earlier_trips="size",
        fare_zscore=zscore("fare", "mean", deviation()),
    )
