"""Parquet write options for tables and scratch data."""

# A column falls back to plain encoding once its dictionary exceeds the page size. The default 1 MB page holds
# only 8,000 ids of 128 characters. Snappy cannot compress such ids or the trip keys, whereas Zstandard halves them.
WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}
