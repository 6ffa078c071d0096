"""Corpus fixtures for the LLM job tests."""

import pytest

from foliocut.llm.queries import read_corpus


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir) -> list:
    return read_corpus(spark, corpus_dir).collect()
