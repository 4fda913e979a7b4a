"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from farelens.sources.scratch import materialize
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    perturb_text,
)


def write_corpus(spark, corpus_path, rows) -> str:
    documents(spark, rows).write.parquet(str(corpus_path / "documents.parquet"))
    labels_df = spark.range(40).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(str(corpus_path / "labels.parquet"))
    return str(corpus_path)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, encode):
    # The email address is synthetic.
    clean_rows = [
        (doc_id, f"{generate_text(doc_id, 150, lang)} jo@example.com", lang)
        for doc_id, lang in enumerate(["en", "de"] * 40)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], "en"),
        (101, perturb_text(clean_rows[1][1], 1, 0), "de"),
        clean_rows[2],
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=200),
        (300, generate_text(300).upper(), "en"),
        (None, None, None),
    ]
    input_dir = write_corpus(
        spark, tmp_path, clean_rows + duplicate_rows + low_quality_rows
    )

    docs_df = raw_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, input_dir))

    assert all(
        stage_outputs[name].dtypes == raw_df.dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert values(stage_outputs["quality"], "doc_id") == sorted(
        [*range(80), 100, 101, 2]
    )
    assert values(stage_outputs["near_dedup"], "doc_id") == list(range(80))
    assert set(
        values(stage_outputs["pii"], "right(text, 8)", "n_chars - length(text)")
    ) == {(" [EMAIL]", 0)}
    sampled_langs = values(stage_outputs["mixing"], "lang")
    assert sampled_langs.count("en") >= 39 and 6 <= sampled_langs.count("de") <= 24
    packed_tokens = {
        doc_id: np.frombuffer(ids, "<u4").tolist()
        for doc_id, ids in collect_by_doc_id(stage_outputs["packing"], "ids").items()
    }
    assert packed_tokens == {
        doc_id: [*encode(text), 2]
        for doc_id, text in collect_by_doc_id(stage_outputs["mixing"], "text").items()
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def filter_even_ids(_, docs_df, input_dir):
        started_stages.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(_, docs_df, input_dir):
        started_stages.append("flaky")
        return docs_df.filter(
            f"assert_true(doc_id != 4 OR {started_stages.count('flaky') > 1}, 'midway') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("flaky", fail_once)]
    )
    input_dir = write_corpus(spark, tmp_path, enumerate("abcdefg"))
    work_dir = str(tmp_path / "work")
    with pytest.raises(PySparkException, match="midway"):
        corpus_pipeline.run_resumable(spark, input_dir, work_dir)
    for _ in range(2):
        assert values(
            corpus_pipeline.run_resumable(spark, input_dir, work_dir), "doc_id"
        ) == [0, 2, 4, 6]
    assert started_stages == ["even", "flaky", "flaky"]


@pytest.mark.parametrize("keeping_stages", [False, True])
def test_empty_corpus_produces_no_sequences(spark, tmp_path, keeping_stages):
    work_args = ["--work", str(tmp_path / "work")] if keeping_stages else []
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, []), str(tmp_path / "sequences"), *work_args]
    )
    assert values(spark.read.parquet(str(tmp_path / "sequences"))) == []
