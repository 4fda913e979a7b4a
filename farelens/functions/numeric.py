"""Numeric SQL expressions whose results are independent of partitioning."""

# Used instead of 0.5, which would round the largest double below 0.5 up to the next integer.
_JUST_UNDER_HALF = "0.49999999999999994D"

BINS_PER_MAGNITUDE = 2**14


def double(value: float | None) -> str:
    """Format a Python number as a SQL double literal without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def round_half_away(value: str, decimals: int) -> str:
    """Scale by ``10 ** decimals``, round to the nearest integer with ties away from zero, and scale back.

    Spark's ``round`` converts via a decimal string, which is slow and treats 1.005 as a tie although the double is smaller.
    ``rint`` handles values where ``floor`` would overflow a bigint, and adding zero normalizes negative zero.
    """
    scale = f"{10**decimals}D"
    scaled = f"({value}) * {scale}"
    magnitude = (
        f"greatest(floor(abs({scaled}) + {_JUST_UNDER_HALF}), rint(abs({scaled})))"
    )
    return f"(signum({value}) * {magnitude} / {scale} + 0D)"


def exact_sum(value: str) -> str:
    """Return a sum aggregate that is exact to six decimals and thus independent of row order; null if all values are null.

    Integer parts and millionths are summed separately. Doubles add integers exactly, are much cheaper than decimals,
    and cannot overflow.
    """
    return f"((sum(rint({value})) * 1e6 + sum(rint(({value} - rint({value})) * 1e6))) / 1e6)"


def exact_mean(value: str) -> str:
    """Return a mean aggregate: ``exact_sum`` divided by the non-null count."""
    return f"try_divide({exact_sum(value)}, count({value}))"


def sample_stddev(value: str) -> str:
    """Return a sample standard deviation aggregate.

    Constant input gives exactly 0, where merging partial means would otherwise leave floating-point error.
    """
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def zscore(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, rounded to four decimals; null if ``stddev`` is 0 or null."""
    return round_half_away(f"try_divide({value} - {mean}, {stddev})", 4)


def magnitude_bin(value: str) -> str:
    """Map a value to a log-scale histogram bin. Binning preserves order and needs no known value range."""
    return f"floor(signum({value}) * log1p(abs({value})) * {BINS_PER_MAGNITUDE})"
