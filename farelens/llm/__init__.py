"""Prepare a text corpus for language model training: filtering, deduplication, redaction, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, text is never truncated, other columns are ignored regardless of name, and empty input gives empty output.
Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires rerunning its tasks.
"""
