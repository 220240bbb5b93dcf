"""Fixtures for the corpus tests."""

import pytest

from tests.llm.made_up import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Small synthetic tables with nulls, edge-case and very long texts, and duplicates."""
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
