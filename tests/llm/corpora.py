"""Test helpers for building synthetic text and document DataFrames."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_LANGUAGES = {
    "en": (
        "the of and to a in is that it for was on".split(),
        "th er on an re he in ed nd ha at ing tion ly".split(),
    ),
    "de": (
        "der die und den von zu das mit sich des auf ist".split(),
        "sch ein ung ber lich ü keit ach pf tz ö".split(),
    ),
    "fr": (
        "le la les et une du est pour dans qui sur au".split(),
        "eau oi é è ment eux ç ier vi aux elle".split(),
    ),
}

# Column names the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMN_NAMES = (
    "id digest words kept salt salts slot bits rate copies length start stop runs rank size bucket class_id row word "
    "content_hash registers spans domain feature bytes anchor piece offset ids host path site edits signatures"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "a b c d",
    "É é\u00a0é \u2003 🚕🚕",
    "\0 \0\0",
    "x" * 70,
    "a " * 300,
]


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random pseudo-words with the language's stop words."""
    rng, (stop_words, syllables) = Random(seed), _LANGUAGES[lang]

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choices(stop_words, [1 / rank for rank in range(1, 13)])[0]
            if rng.random() < 0.3
            else pseudo_word
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    """Randomly replace or delete words in the text."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["the"], [f"new{rng.randrange(3)}"]]
        )
    return " ".join(words)


def documents(
    spark,
    texts: Mapping[int, str | None] | Iterable[tuple],
    add_colliding_columns: bool = True,
):
    """Build a three-partition DataFrame from an ID-to-text mapping or ``(doc_id, text[, lang])`` tuples."""
    rows = [
        (*row, "en")[:3]
        for row in (texts.items() if isinstance(texts, Mapping) else texts)
    ]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, None, row[1] and len(row[1]) or None)))
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in COLLIDING_COLUMN_NAMES
            if add_colliding_columns
        ),
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    """Read the document texts in ``data_dir`` into a dict keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_doc_id(df, *columns: str) -> dict:
    """Collect columns into a dict keyed by ``doc_id``, with scalars for one column and tuples otherwise."""
    rows = df.selectExpr("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
