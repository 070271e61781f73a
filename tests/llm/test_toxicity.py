"""Tests for toxicity scoring on held-out documents. The insults are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from stoplag.llm.queries import toxicity_scores
from stoplag.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    to_multiset,
    make_document,
    is_held_out,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ["gronk", "zibbet", "mulkwort", "fööp"]


def make_labelled_rows() -> tuple[list[tuple], list[tuple]]:
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randint(20, 400)).split(" ")
        for _ in range(rng.randint(1, 3) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append(make_document(doc_id, " ".join(words)))
    return rows, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]


@pytest.fixture
def model(spark, documents):
    rows, labels = make_labelled_rows()
    return train_toxicity_model(
        documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_scores_every_document(spark, corpus):
    result = toxicity_scores(spark, corpus).collect()
    ids = [row["doc_id"] for row in read_rows(corpus)]
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (i, is_held_out(i, 3, 1)) for i in ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    rows, labels = make_labelled_rows()
    flipped_labels = [
        (doc_id, toxic ^ is_held_out(doc_id, 3, 1)) for doc_id, toxic in labels
    ]
    result_df = toxicity_scores(
        spark, write_corpus(tmp_path / "a", documents=rows, labels=labels)
    )
    flipped_result_df = toxicity_scores(
        spark, write_corpus(tmp_path / "b", documents=rows, labels=flipped_labels)
    )
    assert to_multiset(result_df, "doc_id", "predicted") == to_multiset(labels)
    assert to_multiset(flipped_result_df) == to_multiset(result_df)


def test_false_positive_rate_and_recall_on_recorded_corpus(spark, recorded):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(recorded, "labels")}
    held_out = toxicity_scores(spark, recorded).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]


def test_does_not_overfit_to_word_shared_by_two_toxic_documents(spark, documents):
    rows, labels = make_labelled_rows()
    rows += [
        make_document(doc_id, generate_text(doc_id, 200)) for doc_id in range(600, 700)
    ]
    rows += [
        make_document(doc_id, generate_text(doc_id, 30) + ". Teapot.")
        for doc_id in (700, 701)
    ]
    labels += [(doc_id, int(doc_id >= 700)) for doc_id in range(600, 702)]
    model = train_toxicity_model(
        documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored_df = score_toxicity(
        documents([make_document(0, "Teapot."), make_document(1, "Gronk.")]), model
    )
    benign_row, toxic_row = scored_df.orderBy("doc_id").collect()
    assert benign_row.score < 0.7 <= toxic_row.score


def test_finds_offending_sentence_at_end_of_long_text(documents, model):
    clean_text = "😀 " + generate_text(1000, 20_000) + ".\n"
    rows = [
        make_document(0, clean_text),
        make_document(1, clean_text + "Thing ZIBBET, shea! Anly."),
        make_document(2, None),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(rows)), model
    ).orderBy("doc_id")
    benign_row, toxic_row, null_row = scored_df.collect()
    assert benign_row.score < 0.5 and not benign_row.offending
    assert [toxic_row.text[start:end] for start, end, _ in toxic_row.offending] == [
        "Thing ZIBBET, shea"
    ]
    assert (null_row.score, null_row.offending) == (0, [])


def test_document_score_is_noisy_or_of_sentence_scores(documents, model):
    low_confidence_model = model._replace(weights=model.weights / 10, bias=-2.0)
    docs_df = documents([make_document(0, "gronk. shea thing!? er fööp\nly")])
    scored_row = score_toxicity(
        docs_df, low_confidence_model, offending_score=0
    ).first()
    assert len(scored_row.offending) == 4
    assert scored_row.score == pytest.approx(
        1 - math.prod(1 - span.score for span in scored_row.offending)
    )


@pytest.mark.parametrize(
    "examples",
    [
        [("", 1)],
        [(None, 1), ("fine", 0)],
        [("gronk", 1), ("gronk!", 1)],
        [("a", 1), ("a", 0)],
    ],
)
def test_degenerate_training_data_produces_valid_scores(spark, documents, examples):
    docs_df = documents(
        [make_document(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
