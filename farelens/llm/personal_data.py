"""PII detection and redaction using pattern matching and a boosted-tree classifier.

Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers are always flagged as certain.
High-recall generators propose other candidates, such as local phone numbers, account numbers and credentials. The
classifier scores each by format and context against a calibrated per-kind threshold. Detection needs no shuffle.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from farelens.frames import project
from farelens.llm.kernels.redaction import SPANS_TYPE, PiiDetector
from farelens.llm.personal_data_examples import generate_synthetic_examples
from farelens.llm.text import texts


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained on synthetic examples, for corpora without labeled data."""
    return PiiDetector.fit(generate_synthetic_examples())


def fit_detector(
    labeled_df: DataFrame, max_examples: int = 10_000, precision: float = 0.98
) -> PiiDetector:
    """Train on a random sample of up to ``max_examples`` rows, each with ``text`` and all its labeled ``spans``."""
    sample = (
        labeled_df.where("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(xxhash64("text"))
        .take(max_examples)
    )
    return PiiDetector.fit(
        [
            (text, {(span.kind, span.start, span.stop) for span in spans or ()})
            for text, spans in sample
        ],
        precision,
    )


def find_personal_data(
    documents: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row.

    Each span has a ``kind``, ``start`` and ``stop`` offsets in code points, and a ``certain`` flag. Spans are sorted by
    start, then kind. Two spans can overlap only if both are ``certain`` and their kinds differ.
    """
    model = detector or default_detector()

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans(text: pa.Array) -> pa.Array:
        return model.span_lists(text)

    return texts(documents).select("doc_id", detect_spans("text").alias("spans"))


def build_redaction_edits(
    documents: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Return one edit per PII span: ``doc_id``, ``start``, ``stop`` and a ``replacement`` tag."""
    # With a plain inline, Spark would evaluate the detector a second time to filter out rows without spans.
    spans = (
        find_personal_data(documents, detector)
        .selectExpr("doc_id", "inline_outer(spans)")
        .dropna(subset="kind")
    )
    return project(
        spans, "doc_id", "start", "stop", replacement="concat('[', upper(kind), ']')"
    )


def redact(documents: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows, columns and nulls."""
    model = detector or default_detector()

    @arrow_udf("string")
    def redact_text(text: pa.Array) -> pa.Array:
        return model.redacted(text)

    return documents.withColumn("text", redact_text(col("text").cast("string")))
