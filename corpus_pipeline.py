"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
of corpus tables. Every stage except the last preserves its input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farelens.llm.corpus import Corpus
from farelens.llm.mixing import mix_documents
from farelens.llm.near_duplicates import drop_near_duplicates
from farelens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from farelens.llm.personal_data import redact
from farelens.llm.quality import drop_low_quality
from farelens.llm.queries import END_OF_DOCUMENT_ID, LANGUAGE_TARGETS
from farelens.session import build_session
from farelens.sources import paths
from farelens.sources.scratch import keeps_only_result, materialize, scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or atypical of their language. Duplicates are kept or dropped together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% five-word shingle similarity) and drop duplicate rows."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the largest sample with the target language mix, without replacement. Keep all rows if no text is labelled."""
    return mix_documents(
        docs, Corpus(spark, sf_dir).language_labels(docs), LANGUAGE_TARGETS, max_rate=1
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign them positions in sequences. Null text yields only the end token."""
    return assign_pieces_to_sequences(tokenize_into_pieces(docs, END_OF_DOCUMENT_ID))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    return _apply_stages(Corpus(spark, sf_dir).documents(), sf_dir)


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` and skip completed stages.

    Call it again to resume a failed run. Use a separate ``work_dir`` for each version of the corpus.
    """
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = _load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the latest attempt if it succeeded, otherwise compute a new one. Failed attempts are not cleaned up."""
    attempts = paths.list_file_sizes(spark.sparkContext, folder, "attempt-")
    latest_attempt = max(
        (int(name.removeprefix("attempt-")) for name in attempts), default=0
    )
    if not paths.exists(
        spark.sparkContext, f"{folder}/attempt-{latest_attempt}/_SUCCESS"
    ):
        latest_attempt += 1
        with scope(spark):
            compute().write.parquet(f"{folder}/attempt-{latest_attempt}")
    return spark.read.parquet(f"{folder}/attempt-{latest_attempt}")


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write one row per sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keep each stage's result here, and skip finished stages",
    )
    options = parser.parse_args(argv)
    spark = build_session(options.local)
    pieces = (
        run_resumable(spark, options.corpus, options.work)
        if options.work
        else run(spark, options.corpus)
    )
    assemble_sequences(pieces).write.parquet(options.output)


if __name__ == "__main__":
    main()
