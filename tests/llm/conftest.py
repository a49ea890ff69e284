"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
import tokenizers

from orderloom.llm.queries import TOKENIZER_FILE, default_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="session")
def library():
    """Load a reference tokenizer with the same vocabulary using the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
