"""Bin-pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelens.frames import aggregate, create_local_dataframe, over, project
from farelens.llm.kernels.tokens import piece_rows
from farelens.llm.packing_plan import PackingPattern, plan_sequences
from farelens.llm.text import texts
from farelens.llm.vocabulary import broadcast_vocabulary
from farelens.sources.scratch import materialize

CAPACITY = 1024
PIECES_PER_SHARE = 50
MOST_SHARES = 16_384

_SLOT = dict.fromkeys(
    ["length", "first_rank", "last_rank", "each", "first_sequence", "first_offset"],
    "bigint",
)


def tokenize_into_pieces(
    documents: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    ``ids`` contains little-endian 32-bit integers. ``end_id`` is appended to every document, so an empty document has
    one token. Documents longer than ``capacity`` are split into full-length pieces, except that the first piece may be
    shorter. Each row is split independently, regardless of its id.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    return texts(documents).mapInArrow(
        partial(piece_rows, vocabulary=vocabulary, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence, both zero-based.

    The plan has one slot per piece, and pieces are matched to slots by their rank among pieces of the same length.
    Ranks are based on a hash of ``doc_id`` and ``piece``. Duplicate rows each get their own slot.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    hashed = materialize(
        project(unassigned, "length", ticket="xxhash64(doc_id, piece)", row="struct(*)")
    )
    counts = dict(aggregate(hashed, "length", pieces="count(*)").take(capacity + 1))
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    spark = pieces.sparkSession
    slots = broadcast(
        create_local_dataframe(
            spark, _iter_slots(plan_sequences(counts, capacity)), _SLOT
        )
    )
    histogram = broadcast(
        create_local_dataframe(
            spark, counts.items(), {"length": "bigint", "pieces": "bigint"}
        )
    )
    ranked = _rank_within_length(hashed.join(histogram, "length"))
    return project(
        ranked.join(slots, "length").filter("rank BETWEEN first_rank AND last_rank"),
        "row.*",
        sequence_id="first_sequence + (rank - first_rank) DIV each",
        offset="first_offset + (rank - first_rank) % each * length",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped = aggregate(
        assigned_pieces,
        "sequence_id",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = (
        "aggregate(parts.ids, binary(''), (so_far, part) -> concat(so_far, part))"
    )
    return project(
        grouped,
        "sequence_id",
        ids=ids_expr,
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    ranks: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            yield length, ranks[length], ranks[
                length
            ] + count * pattern.sequences - 1, count, sequence_id, offset
            ranks[length] += count * pattern.sequences
            offset += count * length
        sequence_id += pattern.sequences


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    Frequent lengths are salted into buckets, and each bucket's ranks are offset by the sizes of the preceding buckets.
    """
    salted = project(
        pieces,
        "*",
        share=f"pmod(ticket, least(ceil(pieces / {PIECES_PER_SHARE}), {MOST_SHARES}))",
    )
    bucket_sizes = aggregate(salted, "length", "share", size="count(*)")
    offsets = project(
        bucket_sizes,
        "length",
        "share",
        before=f"sum(size) {over(['length'], 'share')} - size",
    )
    local_rank = f"row_number() {over(['length', 'share'], 'ticket')}"
    return project(
        salted.join(offsets, ["length", "share"]),
        "length",
        "row",
        rank=f"before + {local_rank} - 1",
    )
