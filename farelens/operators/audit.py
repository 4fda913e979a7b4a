"""Audits for issues hidden by deduplication and insert-only loads: conflicting duplicates, missed updates, late data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project, union_all
from farelens.functions import temporal
from farelens.functions.hashing import row_hash
from farelens.functions.numeric import exact_sum, round_half_away
from farelens.functions.trip import IS_LOADABLE
from farelens.operators import merge
from farelens.operators.dedup import first_per_key
from farelens.operators.joins import split_by_keys
from farelens.operators.percentiles import compute_percentiles
from farelens.operators.windows import LoadWindow, window_predicate
from farelens.schema import END, FEED_SCHEMA, KEY_COLUMN, START_COLUMN, TRIP_SCHEMA
from farelens.sources.scratch import staged


def find_conflicting_duplicates(trips_df: DataFrame) -> DataFrame:
    """Return keys with conflicting rows, and the columns that differ. Null is distinct from any non-null value.

    Conflicts are rare, so candidates are found from key and row hashes first. A bounded-size Bloom filter then keeps
    the other full rows out of the shuffle.
    """
    keyed_df = project(
        trips_df.filter(f"{KEY_COLUMN} IS NOT NULL"),
        *TRIP_SCHEMA,
        key_hash=f"xxhash64({KEY_COLUMN})",
    )
    conflict_flags_df = aggregate(
        keyed_df,
        "key_hash",
        varies=f"min({row_hash(TRIP_SCHEMA, 1)}) <> max({row_hash(TRIP_SCHEMA, 1)})",
    )
    candidates_df, _ = split_by_keys(
        keyed_df, conflict_flags_df.filter("varies"), "key_hash"
    )
    versions_df = aggregate(candidates_df, *TRIP_SCHEMA, copies="count(*)")
    diff_exprs = ", ".join(
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TRIP_SCHEMA
        if name != KEY_COLUMN
    )
    per_key_df = aggregate(
        versions_df,
        KEY_COLUMN,
        n_records="sum(copies)",
        n_versions="count(*)",
        differing_columns=f"concat_ws(',', {diff_exprs})",
        first_date=temporal.day(f"min({START_COLUMN})"),
        last_date=temporal.day(f"max({START_COLUMN})"),
    )
    return per_key_df.filter("n_versions > 1")


def reconcile(
    source_df: DataFrame, target_df: DataFrame, period: LoadWindow
) -> DataFrame:
    """Return keys that have a trip in ``period`` but no target row equal to a loadable source row.

    ``finding`` is 'missing' if the trip was never loaded, 'withdrawn' if it is no longer in the source, and 'changed'
    otherwise. All rows of a key are compared, regardless of date. The comparison uses a 128-bit hash to keep long
    text columns out of the shuffle.
    """
    version_exprs = {
        "digest_high": row_hash(TRIP_SCHEMA, 1),
        "digest_low": row_hash(TRIP_SCHEMA, 2),
        "in_period": window_predicate(period),
    }
    hashed_dfs = [
        project(
            source_df.filter(IS_LOADABLE),
            KEY_COLUMN,
            "fare",
            **version_exprs,
            in_source="true",
        ),
        project(target_df, KEY_COLUMN, "fare", **version_exprs, in_source="false"),
    ]
    versions_df = aggregate(
        union_all(hashed_dfs).filter(f"{KEY_COLUMN} IS NOT NULL"),
        KEY_COLUMN,
        "fare",
        *version_exprs,
        source_copies="count_if(in_source)",
        raw_copies="count_if(NOT in_source)",
    )
    per_key_df = aggregate(
        versions_df,
        KEY_COLUMN,
        in_period="any(in_period)",
        agrees="any(source_copies > 0 AND raw_copies > 0)",
        source_rows="sum(source_copies)",
        raw_rows="sum(raw_copies)",
        source_fare="max(if(source_copies > 0, fare, NULL))",
        raw_fare="max(if(raw_copies > 0, fare, NULL))",
    )
    finding_expr = "CASE WHEN raw_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'withdrawn' ELSE 'changed' END"
    mismatched_df = per_key_df.filter("in_period AND NOT agrees")
    return project(
        mismatched_df,
        KEY_COLUMN,
        f"{finding_expr} AS finding",
        "source_rows",
        "raw_rows",
        "source_fare",
        "raw_fare",
    )


def publishing_delays(feed_df: DataFrame) -> DataFrame:
    """Compute the median, p99 and maximum delay in seconds from trip end to first publication, per company.

    Use this to size the lookback window for catch-up loads. Corrections and redeliveries do not count as extra trips.
    """
    completed_df = project(
        feed_df.filter(f"{END} IS NOT NULL"),
        KEY_COLUMN,
        "company",
        END,
        *merge.FEED_CHANNEL.order,
    )
    first_published_df = first_per_key(
        completed_df, [merge.identity(merge.FEED_CHANNEL)], merge.FEED_CHANNEL.order
    )
    percentiles = {"median_seconds": 50, "p99_seconds": 99, "max_seconds": 100}
    with staged(
        project(
            first_published_df,
            "company",
            delay=temporal.seconds_between(END, "publish_time"),
        )
    ) as delays_df:
        percentiles_df = compute_percentiles(
            delays_df, "delay", list(percentiles.values()), by=["company"]
        )
    pivot_exprs = {
        name: f"max(if(pct = {pct}, percentile, NULL))"
        for name, pct in percentiles.items()
    }
    return aggregate(percentiles_df, "company", trips="max(row_count)", **pivot_exprs)


def correction_impact(feed_df: DataFrame) -> DataFrame:
    """Compare trip counts and revenue per start date using each key's first versus latest loadable message.

    The difference is the error from insert-only loading. Messages with a null key cannot be corrected and are excluded.
    """
    version_expr = f"struct(publish_time, message_id, {temporal.day(START_COLUMN)} AS trip_date, trip_total)"
    loadable_df = feed_df.filter(f"{KEY_COLUMN} IS NOT NULL AND {IS_LOADABLE}")
    per_key_df = aggregate(
        loadable_df,
        KEY_COLUMN,
        earliest=f"min({version_expr})",
        latest=f"max({version_expr})",
    )
    unpivot_expr = "stack(2, 'first', earliest, 'latest', latest) AS (rule, kept)"
    unpivoted_df = project(
        project(per_key_df, unpivot_expr),
        "rule",
        "kept.trip_date",
        amount="coalesce(kept.trip_total, 0D)",
    )
    agg_exprs = {}
    for rule in ("first", "latest"):
        agg_exprs[f"{rule}_trips"] = f"count_if(rule = '{rule}')"
        agg_exprs[f"{rule}_revenue"] = round_half_away(
            exact_sum(f"if(rule = '{rule}', amount, 0D)"), 2
        )
    revenue_change = round_half_away("latest_revenue - first_revenue", 2)
    return project(
        aggregate(unpivoted_df, "trip_date", **agg_exprs),
        "*",
        revenue_change=revenue_change,
    )


def find_matching_records(
    tables: Mapping[str, DataFrame], column: str, value: object
) -> DataFrame:
    """Return all rows where ``column`` equals ``value``, without deduplication, with the table name in ``origin``."""
    matches_by_table = {
        name: df.filter(df[column] == value) for name, df in tables.items()
    }
    matches_df = union_all(
        project(df, "*", origin=f"'{name}'") for name, df in matches_by_table.items()
    )
    return project(
        matches_df,
        "origin",
        *(name for name in FEED_SCHEMA if name in matches_df.columns),
    )
