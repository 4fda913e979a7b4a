"""Broadcast a tokenizer so that executors do not need access to the tokenizer file."""

import json
import os
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from farelens.llm.kernels.tokens import SEPARATOR

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization pattern. Long whitespace runs are matched in chunks to avoid a regex stack overflow.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"

# Bytes that map to their own code point in byte-level BPE files. The rest map to code points starting at 0x100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a fixed-size encoder built from a ``tokenizers`` byte-level BPE file, along with a per-worker cache.

    The file defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. The encoder produces the same ids as
    ``tokenizers``, including added tokens, but merges by rank, which is several times faster.
    """
    config = json.loads(
        Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )
    if not _is_plain_byte_level(config):
        raise ValueError(
            "The tokenizer must be byte-level BPE with ids in merge order, no normalizer and no added space."
        )
    remapped_bytes = enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
    code_point_to_byte = dict(remapped_bytes)
    vocabulary = config["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_tokens
    }
    special_tokens[SEPARATOR] = max((vocabulary | special_tokens).values()) + 1
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return spark.sparkContext.broadcast((encoding, {}))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_token_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    added_tokens_whitespace_free = all(
        token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        not config["normalizer"]
        and added_tokens_whitespace_free
        and merged_token_ids == sorted(merged_token_ids)
    )
