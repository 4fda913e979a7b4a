"""Predefined queries that run the text operators over a full corpus. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import project
from farelens.llm.corpus import Corpus
from farelens.llm.mixing import mixing_rates
from farelens.llm.near_duplicates import near_duplicate_components
from farelens.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from farelens.llm.paragraphs import remove_repeated_paragraphs
from farelens.llm.personal_data import find_personal_data, build_redaction_edits
from farelens.llm.quality import judge_documents
from farelens.llm.suffix_index import remove_repeated_strings
from farelens.llm.token_counts import apply_edits, build_segment_trees
from farelens.llm.urls import UrlRule, classify_urls
from farelens.sources.scratch import materialize

LANGUAGE_TARGETS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, distances from its language profile, and ``kept`` flag."""
    return judge_documents(Corpus(spark, data_dir).documents()).drop("content_hash")


def paragraph_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages seen in earlier documents, and count the bytes and spans removed."""
    deduplicated = remove_repeated_paragraphs(Corpus(spark, data_dir).documents())
    removal_metrics = (
        "n_bytes - octet_length(text) AS n_removed",
        "bigint(size(runs)) AS n_spans",
    )
    return project(deduplicated, "doc_id", "n_bytes", *removal_metrics, "text")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its sampling rate and copy count for the target language mix."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    rates = mixing_rates(documents, corpus.language_labels(documents), LANGUAGE_TARGETS)
    posteriors = {
        f"p_{lang}": f"coalesce(posteriors['{lang}'], 0)" for lang in LANGUAGE_TARGETS
    }
    return project(rates, "doc_id", "n_tokens", "rate", "copies", **posteriors)


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII redaction, along with its edits and re-encoded characters."""
    documents = Corpus(spark, data_dir).documents()
    trees = materialize(build_segment_trees(documents))
    edited = apply_edits(documents, trees, build_redaction_edits(documents))
    edit_metrics = project(edited, "doc_id", "n_edits", "n_reencoded", after="n_tokens")
    return project(
        trees.select("doc_id", "n_tokens").join(edit_metrics, "doc_id", "left"),
        "doc_id",
        "n_tokens",
        n_tokens_edited="coalesce(after, n_tokens)",
        n_edits="coalesce(n_edits, 0)",
        n_reencoded="coalesce(n_reencoded, 0)",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, verdict and host reputation."""
    corpus = Corpus(spark, data_dir)
    return classify_urls(corpus.pages(), corpus.page_outcomes(), URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a hash of each document's ``certain`` spans, and all spans as ``kind:start:stop``."""
    detections = find_personal_data(Corpus(spark, data_dir).documents())
    span_list_template = "array_join(transform({}, it -> concat_ws(':', it.kind, it.start, it.stop)), ',')"
    kinds = ("email", "ip", "card", "phone")
    return project(
        project(detections, "*", base="filter(spans, it -> it.certain)"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, it -> it.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({span_list_template.format('base')}, 256)",
        spans=span_list_template.format("spans"),
    )


def repeated_string_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    return project(
        remove_repeated_strings(Corpus(spark, data_dir).documents()),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(runs))",
        kept_sha256="sha2(kept, 256)",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(
        Corpus(spark, data_dir).documents(), END_OF_DOCUMENT_ID
    )
    return assign_pieces_to_sequences(
        project(pieces, "doc_id", "piece", "start", "length", ids_crc32="crc32(ids)")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, connected component at 85% similarity, and whether it is first in it."""
    return near_duplicate_components(
        Corpus(spark, data_dir).documents(), threshold_pct=85
    )
