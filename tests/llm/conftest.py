"""Shared dataset fixtures for the training-data operator tests."""

import pytest

from tests.llm.corpora import TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """A directory in which every corpus table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty_corpus"), dict.fromkeys(TABLES, ())
    )
