"""Deterministic uniform sampling based on row values and a seed, independent of row order and partitioning.

Each row gets a random draw between 0 and 1, and the rows with the lowest draws are selected. A row hash alone would
give all duplicates the same draw, so duplicates are counted and numbered to give each its own. Counting requires a
shuffle, so a large table is first prefiltered to the few candidate rows that could be selected.
"""

import math

from pyspark.sql import DataFrame

from farelens.frames import aggregate, with_columns_evaluated_once, project
from farelens.functions.hashing import row_hash, uniform
from farelens.functions.numeric import double
from farelens.operators.joins import prefilter_by_keys
from farelens.sources.scratch import materialize

SEED = 42

_MIN_SAMPLE_SIZE = 10_000

# A selectable row occurs in the presample 50 or more times on average, and fewer than 3 times with probability < 1e-18.
_EXPECTED_OCCURRENCES = 50
_MIN_OCCURRENCES = 3


def sample_exact(
    df: DataFrame, size: int, seed: int = SEED, population: int | None = None
) -> DataFrame:
    """Sample exactly ``min(size, population)`` rows without replacement, adding a random sort key in ``ticket``.

    ``population`` is the row count of ``df``, and is computed if not provided.
    """
    population = df.count() if population is None else population
    threshold = sampling_threshold(size, population)
    candidates = (
        filter_sample_candidates(df, threshold, seed)
        if worth_narrowing(size, population)
        else df
    )
    sample = (
        with_random_draws(candidates, size, seed)
        .filter(f"draw < {threshold}")
        .orderBy("draw", "ticket")
        .limit(size)
    )
    # Rehash, because the ticket values of the selected rows are not uniformly distributed.
    return project(sample, *df.columns, ticket="xxhash64(ticket)")


def subsample(sample: DataFrame, size: int) -> DataFrame:
    """Take a smaller uniform sample from the result of ``sample_exact``."""
    return sample.orderBy("ticket").limit(size)


def with_random_draws(
    df: DataFrame, max_sample_size: int, seed: int = SEED
) -> DataFrame:
    """Add a ``ticket`` hash and a random ``draw`` between 0 and 1 to each row.

    The rows with the lowest draws, up to ``max_sample_size``, form a uniform sample. Among n identical rows, the first
    draws the minimum of n uniform values and the rest draw above it. A row with more duplicates than a sample could
    hold gets only its lowest draws, scaled to their expected range, so a huge duplicate group costs no more than a
    small one.
    """
    capped_copies = (
        f"least(copies, {max(oversampled_size(max_sample_size), _MIN_SAMPLE_SIZE)})"
    )
    numbered = project(
        aggregate(df, *df.columns, copies="count(*)"),
        "*",
        copy=f"explode(sequence(1, {capped_copies}))",
    )
    base_hash = row_hash(df.columns, seed)
    copy_hash = f"xxhash64({base_hash}, copy)"
    min_draw = f"(-expm1(log1p(-{uniform(base_hash)}) / copies))"
    draw_offset = f"(1 - {min_draw}) * {uniform(copy_hash)} * {capped_copies} / copies"
    return project(
        numbered,
        *df.columns,
        ticket=copy_hash,
        draw=f"{min_draw} + if(copy = 1, 0D, {draw_offset})",
    )


def filter_sample_candidates(
    df: DataFrame, threshold: str, seed: int = SEED
) -> DataFrame:
    """Keep all copies of rows that draw below ``threshold`` in ``with_random_draws``, plus a few false positives.

    A row's hash determines how many copies it needs to draw that low, which is a very large number for nearly all rows.
    Presampling each copy with probability inversely proportional to that number is enough to detect the rows that
    qualify. Shuffle size therefore grows with the sample size, and only logarithmically with the table size. The
    presample is nondeterministic, but it only affects which false positives are kept.
    """
    hashed = with_columns_evaluated_once(df, first_ticket=row_hash(df.columns, seed))
    required_copies = project(
        hashed,
        "first_ticket",
        copies_needed=f"floor({uniform('first_ticket')} / ({threshold}))",
    )
    presample = required_copies.filter(
        f"rand({seed}) * copies_needed < {_EXPECTED_OCCURRENCES}"
    )
    counts = aggregate(presample, *required_copies.columns, sightings="count(*)")
    is_fully_sampled = f"copies_needed <= {_EXPECTED_OCCURRENCES}"
    candidate_keys = materialize(
        counts.filter(
            f"sightings >= if({is_fully_sampled}, copies_needed, {_MIN_OCCURRENCES})"
        )
    )
    return prefilter_by_keys(
        hashed, candidate_keys, "first_ticket", candidate_keys.count()
    ).drop("first_ticket")


def worth_narrowing(size: int, population: int) -> bool:
    """Return whether the population is large enough that ``filter_sample_candidates`` would not presample all of it."""
    return population > _EXPECTED_OCCURRENCES * oversampled_size(size)


def sampling_threshold(size: int, population: int) -> str:
    """Return a draw threshold that at least ``size`` rows fall below, or all rows if the population is smaller."""
    return double(oversampled_size(size) / max(population, 1))


def oversampled_size(size: int) -> int:
    """Return the expected row count at which a Bernoulli sample falls short of ``size`` with probability < 1e-13."""
    return math.ceil(size + 8 * math.sqrt(size) + 40)
