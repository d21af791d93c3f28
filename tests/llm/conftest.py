import os

import pytest

from shoptally.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return read_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return read_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
