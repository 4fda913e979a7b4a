"""Joins that broadcast only after a size check and stay balanced when one key holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from farelens.frames import aggregate, create_local_dataframe, project
from farelens.sources.scratch import materialize

MAX_BROADCAST_GROUPS = 50_000
MAX_BROADCAST_HASHES = 2_000_000
MAX_BROADCAST_KEY_BYTES = 64 << 20

# A Bloom filter has at most this many 64-bit words, which tell up to about ten million keys from all others.
FILTER_WORDS = 1 << 20

# A fuller filter lets through more than four in five of the other keys.
MAX_KEYS_PER_WORD = 64

ROWS_PER_SALT = 500
MAX_SALTS = 16_384


def pin(summary: DataFrame) -> DataFrame:
    """Compute a summary once, into scratch storage. If it has few rows, they are then kept in the plan itself."""
    stored = materialize(summary)
    return _collect_if_small(stored) or stored


def pin_few(summary: DataFrame) -> DataFrame:
    """``pin`` for a summary whose rows are few by construction, and so need not be written first."""
    return _collect_if_small(summary) or materialize(summary)


def join_group_summary(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Give each row the columns of its group, and drop rows whose group is not listed. Null keys match each other.

    ``groups`` is a pinned summary with one row per key, whose ``weight`` column says how many rows that key has. Few
    groups are broadcast. Of many, only the heavy ones are, so that each key left to the shuffle holds a negligible
    share of the rows. A key that may be hot must therefore be listed, even if its rows are filtered out afterwards.
    """
    if small := _collect_if_small(groups):
        return _null_safe_join(rows, broadcast(small), keys, "inner")
    total = aggregate(groups, total=f"sum({weight})").first().total
    # Fewer than n groups can each hold more than one n-th of the total.
    heavy = broadcast(groups.filter(f"{weight} > {total // MAX_BROADCAST_GROUPS}"))
    light_rows = _null_safe_join(rows, heavy, keys, "left_anti")
    return _null_safe_join(rows, heavy, keys, "inner").unionByName(
        _null_safe_join(light_rows, groups, keys, "inner")
    )


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, weight: str, spread_by: str
) -> DataFrame:
    """The inner join of ``rows`` with one row per key, in one pass over ``rows`` and without running a job.

    The ``weight`` column of ``groups``, which is read twice, says how many rows a key has. The rows of the heaviest
    keys are dealt out by the expression ``spread_by``, and their group is repeated for each share.
    """
    heaviest = (
        groups.filter(f"{weight} > {ROWS_PER_SALT}")
        .orderBy(desc(weight), key)
        .limit(MAX_BROADCAST_GROUPS)
    )
    salts = broadcast(
        project(
            heaviest,
            key,
            salts=f"int(least(ceil({weight} / {ROWS_PER_SALT}), {MAX_SALTS}))",
        )
    )
    dealt = project(
        rows.join(salts, key, "left"),
        *rows.columns,
        salt=f"coalesce(pmod(hash({spread_by}), salts), 0)",
    )
    repeated = project(
        groups.join(salts, key, "left"),
        *groups.columns,
        salt="explode(sequence(0, nvl(salts, 1) - 1))",
    )
    return dealt.join(repeated, [key, "salt"]).drop("salt")


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, weight: str, spread_by: str
) -> DataFrame:
    """``salted_join`` for groups that are computed once, counted, and broadcast instead if they are few."""
    groups = materialize(groups)
    if groups.count() <= MAX_BROADCAST_GROUPS:
        return rows.join(broadcast(groups), key)
    return salted_join(rows, groups, key, weight, spread_by)


def split_by_keys(
    rows: DataFrame, probe: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` expression may have the same value in ``probe``, and those for which it surely has not.

    Neither part is shuffled: the keys are broadcast as a Bloom filter of bounded size. Too many keys for the filter
    only make the first part larger. Null counts as a value.
    """
    slot = f"pmod(xxhash64({key}), {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    words = broadcast(
        aggregate(project(probe, slot=slot, mask=mask), "slot", bits="bit_or(mask)")
    )
    hit = (expr(slot) == words.slot) & (words.bits.bitwiseAND(expr(mask)) == expr(mask))
    return rows.join(words, hit, "left_semi"), rows.join(words, hit, "left_anti")


def prefilter_by_keys(
    rows: DataFrame, probe: DataFrame, key: str, probe_rows: int
) -> DataFrame:
    """A superset of the rows whose key occurs in ``probe``, which has at most ``probe_rows`` rows.

    A small probe is broadcast as 8-byte hashes and a larger one as a Bloom filter, so a large table loses most of its
    rows before any shuffle.
    """
    if probe_rows > MAX_BROADCAST_HASHES:
        return (
            split_by_keys(rows, probe, key)[0]
            if probe_rows <= MAX_KEYS_PER_WORD * FILTER_WORDS
            else rows
        )
    hashes = project(probe, probed_hash=f"xxhash64({key})")
    return rows.join(
        broadcast(hashes), expr(f"xxhash64({key}) = probed_hash"), "left_semi"
    )


def anti_join(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """The rows whose text key is null or does not occur in ``unwanted``, however often a key repeats in ``rows``.

    If the keys are too many to broadcast, only the rows that their Bloom filter suspects are shuffled and compared.
    """
    unwanted = unwanted.select(key)
    key_bytes = (
        aggregate(
            unwanted, size=f"coalesce(sum(coalesce(octet_length({key}), 0) + 16), 0)"
        )
        .first()
        .size
    )
    if key_bytes <= MAX_BROADCAST_KEY_BYTES:
        return rows.join(broadcast(unwanted), key, "left_anti")
    marks = project(unwanted.distinct(), key, is_unwanted="true")
    suspects, others = split_by_keys(rows, unwanted, key)
    groups = pin(aggregate(suspects, key, key_rows="count(*)").join(marks, key, "left"))
    cleared = join_group_summary(suspects, groups, [key], "key_rows").filter(
        "is_unwanted IS NULL"
    )
    return others.unionByName(cleared.drop("key_rows", "is_unwanted"))


def _collect_if_small(frame: DataFrame) -> DataFrame | None:
    head = frame.take(MAX_BROADCAST_GROUPS + 1)
    return (
        create_local_dataframe(frame.sparkSession, head, dict(frame.dtypes))
        if len(head) <= MAX_BROADCAST_GROUPS
        else None
    )


def _null_safe_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed = {key: f"{key}_of_group" for key in keys}
    condition = " AND ".join(f"{key} <=> {other}" for key, other in renamed.items())
    return rows.join(groups.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )
