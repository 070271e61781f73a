"""Tests that serialized task code loads on executors that do not have stoplag installed."""

from __future__ import annotations

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from stoplag.llm import queries, stages
from stoplag.llm.corpus import read_corpus_table


class RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "stoplag"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


@pytest.fixture
def sent(monkeypatch) -> list[bytes]:
    """Capture the pickled Python functions that Spark serializes for tasks."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, function) -> bytes:
        payload = original_dumps(serializer, function)
        # Spark broadcasts a large pickled function and then pickles the Broadcast handle too.
        if not isinstance(function, Broadcast):
            payloads.append(payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
    return payloads


@pytest.mark.parametrize(
    "query",
    [
        queries.sentencepiece_tokens,
        queries.language_model_scores,
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.host_quality,
        queries.toxicity_scores,
        queries.document_languages,
        queries.warc_round_trip,
    ],
)
def test_task_code_is_pickled_by_value(spark, null_corpus, sent, query):
    query(spark, null_corpus)
    assert sent
    for payload in sent:
        RestrictedUnpickler(io.BytesIO(payload)).load()


def test_mixing_scanning_and_redaction_use_no_python_udfs(spark, recorded, sent):
    queries.source_mix(spark, recorded)
    queries.secret_findings(spark, recorded)
    stages.redact_secrets(
        spark, read_corpus_table(spark, recorded, "documents"), recorded
    )
    assert not sent
