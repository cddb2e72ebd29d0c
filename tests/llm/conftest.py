"""Fixtures that load the standard documents table without Spark."""

import pytest

from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def standard_texts(folder):
    return dict(read_rows(folder, "documents", "doc_id", "text"))
