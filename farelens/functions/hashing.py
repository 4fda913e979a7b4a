"""SQL expressions for row hashes and deterministic pseudorandom numbers derived from them."""

from collections.abc import Iterable


def row_hash(columns: Iterable[str], seed: int) -> str:
    """Hash the columns to 64 bits. Spark's hash skips nulls, so each value is paired with a null flag to preserve position."""
    return f"xxhash64({seed}, {', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def uniform(hash_expr: str) -> str:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"
