"""Tests for sequence packing plans and the document-to-sequence round trip."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelens.llm import packing, queries
from farelens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from farelens.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from tests.building import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, read_texts


def sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not (candidates := [space for space in free_space if space >= length]):
            free_space.append(capacity)
        free_space[free_space.index(min(candidates, default=capacity))] -= length
    return len(free_space)


def assert_contiguous_packing(pieces, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_includes_each_piece_exactly_once(lengths):
    plan = plan_sequences(Counter(lengths), 24)
    assert sorted(
        length
        for pattern in plan
        for length in [*pattern.pieces.elements()] * pattern.sequences
    ) == sorted(lengths)
    assert all(
        0 < sum(pattern.pieces.elements()) <= 24 and pattern.sequences > 0
        for pattern in plan
    )
    assert sequences(
        pack_best_fit_decreasing(Counter(lengths), 24)
    ) == count_best_fit_bins(lengths, 24)


@pytest.mark.parametrize(
    "lengths", [{40: 6, 30: 12}, {34: 6, 22: 18}], ids=["pairs", "triples"]
)
def test_complement_packing_outperforms_best_fit_at_scale(lengths):
    counts = {length: count * 10**9 for length, count in lengths.items()}
    assert (
        sequences(plan_sequences(counts, 100))
        == 6 * 10**9
        < sequences(pack_best_fit_decreasing(counts, 100))
    )


def test_packing_round_trips_every_document(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARE", 7)
    tokenizer_edge_cases = [
        "a<|endoftext|> b",
        "x \u00a0 \n\n y's ! !",
        " " * 2000 + "z",
        generate_text(0, 20_000),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *tokenizer_edge_cases,
                *(generate_text(seed, seed) for seed in range(60)),
            ]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    assigned_df = assign_pieces_to_sequences(
        tokenize_into_pieces(documents(spark, rows), 2, 64).selectExpr(
            "*", "1 AS rank", "2 AS offset"
        ),
        64,
    )
    pieces = assigned_df.collect()
    assert_contiguous_packing(pieces, 64)
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(assigned_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.piece == 0 or (piece.length, piece.start) == (
            64,
            len(tokens_by_doc[piece.doc_id]),
        )
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] * (2 if doc_id == 3 else 1) for doc_id, text in rows
    }


def test_sample_corpus_uses_no_more_sequences_than_best_fit(spark, corpus_dir, encode):
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 2], "<u4")
        for doc_id, text in read_texts(corpus_dir).items()
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_contiguous_packing(pieces, 1024)
    assert Counter(piece.doc_id for piece in pieces) == {
        doc_id: math.ceil(len(tokens) / 1024)
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert all(
        piece.ids_crc32
        == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        for piece in pieces
    )
    assert len({piece.sequence_id for piece in pieces}) <= count_best_fit_bins(
        [piece.length for piece in pieces], 1024
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        values(
            assign_pieces_to_sequences(tokenize_into_pieces(documents(spark, {}), 2))
        )
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_pieces_to_sequences(
            tokenize_into_pieces(documents(spark, {1: generate_text(1)}), 2), capacity=8
        )
