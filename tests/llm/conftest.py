"""Shared fixtures for the corpus tests."""

import pytest
import tiktoken

from tieout.llm.tokenizer import PRE_TOKEN, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def count_tokens(vocabulary):
    """Return a reference token counter that encodes the full text directly with tiktoken."""
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN, mergeable_ranks=vocabulary.value, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce block sizes so that a test corpus spans many blocks, as a production corpus does."""
    monkeypatch.setattr("tieout.llm.shared_keys.SLICE_BYTES", 8000)
    monkeypatch.setattr("tieout.llm.arrays.SLICE_BYTES", 2000)
