"""Fixtures for the public tokenizers used as reference implementations."""

import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchline.llm.files import tokenizer_path
from touchline.llm.queries import BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE


@pytest.fixture(scope="session")
def piece_path() -> str:
    return tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def piece_library(piece_path):
    return sentencepiece.SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="session")
def byte_path() -> str:
    return tokenizer_path(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def byte_library(byte_path):
    return Tokenizer.from_file(byte_path)
