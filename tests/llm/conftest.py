"""Fixtures for the text operator tests."""

import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Return the path to a 1,000-document corpus with low-quality text, duplicates, shared passages and PII."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
