"""Corpus fixtures shared by all operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    labels = [(doc_id, doc_id % 9 // 8) for doc_id in range(110)]
    labels += [(3, 1), (3, 1), (4, None), (None, 1), (999, 1)]
    data_dir = tmp_path_factory.mktemp("awkward-corpus")
    return write_corpus(data_dir, documents=make_edge_case_documents(), labels=labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory) -> str:
    rows = [(None,) * 5] * 2
    data_dir = tmp_path_factory.mktemp("null-corpus")
    return write_corpus(
        data_dir, documents=rows, labels=rows, pages=rows, embeddings=rows
    )


@pytest.fixture(params=["recorded", "awkward_corpus", "empty_corpus", "null_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(spark):
    """Return a function that creates a documents DataFrame from rows."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return lambda rows: spark.createDataFrame(rows, schema)
