"""Fixture for the public tokenizer vocabularies stored in TOKENIZER_DIR."""

import os

import pytest

from footfall.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from footfall.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return {
        "bytes": resolve_tokenizer_path(COUNTING_VOCABULARY),
        "words": resolve_tokenizer_path(ENCODING_VOCABULARY),
    }
