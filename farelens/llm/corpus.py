"""Read corpus tables stored as Parquet files in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import project


@dataclass(frozen=True)
class Corpus:
    """A corpus of documents, their source web pages, and labels for a subset of the documents."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def language_labels(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``domain`` (the language) for documents labelled as high quality."""
        high_quality_ids = self._read("labels").filter("quality = 1").select("doc_id")
        return project(documents, "doc_id", domain="string(lang)").join(
            high_quality_ids, "doc_id", "left_semi"
        )

    def page_outcomes(self) -> DataFrame:
        """Return ``url`` and ``bad`` (low quality or toxic) for pages whose path ends in a labelled document's ID."""
        doc_id_expr = r"regexp_extract(string(url), r'://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|\z)', 1)"
        page_urls = project(
            self.pages(), "url", doc_id=f"try_cast({doc_id_expr} AS bigint)"
        )
        labels = project(self._read("labels"), "doc_id", bad="quality = 0 OR toxic = 1")
        return page_urls.join(labels, "doc_id").select("url", "bad")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
