"""Tests for document quality metrics (against a Python reference) and host-level filtering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stoplag.llm.quality import extract_host, fit_prior, evaluate_quality, measure
from stoplag.llm.queries import host_quality
from tests.llm.corpora import (
    to_multiset,
    make_document,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark, corpus):
    result = host_quality(spark, corpus).collect()
    metrics = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_rows(corpus)
    ]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    assert to_multiset(row[:7] for row in result) == to_multiset(expected)
    assert all(
        row.kept is (not row.failed_rules and not row.host_rejected) for row in result
    )


@settings(deadline=None)
@given(st.lists(st.text("aé #\n\r", max_size=40), min_size=1, max_size=5))
def test_batched_metrics_respect_document_boundaries(texts):
    assert list(zip(*measure(pa.array(texts))[:5])) == [
        reference_quality_metrics(text) for text in texts
    ]


def test_host_rejection_requires_sufficient_evidence(documents):
    hosts = {f"fine{n}": (n % 4, 30) for n in range(12)}
    hosts |= {"spam": (45, 5), "unlucky": (2, 1), None: (45, 5)}
    rows = [
        make_document(
            doc_id,
            "short" if doc_id < n_bad else generate_text(doc_id, 60),
            source=host,
        )
        for host, (n_bad, n_good) in hosts.items()
        for doc_id in range(n_bad + n_good)
    ]
    result = evaluate_quality(with_conflicting_columns(documents(rows))).collect()
    kept_counts = Counter(row.source for row in result if row.kept)
    assert kept_counts == {
        host: n_good for host, (_, n_good) in hosts.items() if host != "spam"
    }
    rates = {row.source: row.host_rate for row in result}
    assert 0 < rates["fine0"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.9
    assert rates[None] is None


def test_host_with_average_failure_rate_is_not_rejected(documents):
    rows = [
        make_document(
            n, generate_text(n, 60) if n < 10 else "short", source="ab"[n % 2]
        )
        for n in range(80)
    ]
    assert evaluate_quality(documents(rows)).filter("kept").count() == 10


def test_quality_rule_thresholds(documents):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    cases = {
        make_distinct_words(49): ["too_short"],
        make_distinct_words(50): [],
        make_distinct_words(30) + " ha" * 30: [],
        make_distinct_words(30) + " ha" * 31: ["repeated_phrases"],
        make_distinct_words(60) + "\nmenu" * 3: [],
        make_distinct_words(60) + "\nmenu" * 4: ["repeated_lines"],
        make_distinct_words(60) + "#" * 15: [],
        make_distinct_words(60) + "#" * 16: ["symbols"],
    }
    result_df = evaluate_quality(
        documents([make_document(*row) for row in enumerate(cases)])
    )
    assert [row.failed_rules for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts_df = spark.createDataFrame(pa.table({"n": sizes, "failures": failures}))
    assert fit_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_extracts_normalized_host_from_url(spark):
    urls = [
        ("https://WWW.Example.org:8080/a?b",),
        ("http://a.example.org",),
        ("no url",),
        (None,),
    ]
    result = (
        spark.createDataFrame(urls, "url string").select(extract_host("url")).collect()
    )
    assert [row[0] for row in result] == ["example.org", "a.example.org", None, None]
