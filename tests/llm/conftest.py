"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from tillbook.llm.queries import VOCABULARY_FILENAME
from tillbook.llm.tokens import TextEncoder, resolve_vocabulary_path


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, resolve_vocabulary_path(VOCABULARY_FILENAME), end_id=2)


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that passes the full text to ``tokenizers`` and appends the end token id."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(VOCABULARY_FILENAME)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
