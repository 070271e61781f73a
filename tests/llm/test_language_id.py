"""Tests for language identification on held-out documents."""

from __future__ import annotations

from stoplag.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from stoplag.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    make_document,
    is_held_out,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

ROWS = [
    make_document(i, generate_text(i, 80, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 30)
]


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    rows = read_rows(corpus)
    predictions = document_languages(spark, corpus).collect()
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
    ) == to_multiset(
        (
            row["doc_id"],
            is_held_out(row["doc_id"], 4, 2),
            any(map(str.isalpha, row["text"] or "")),
        )
        for row in rows
    )
    assert {row.lang_pred for row in predictions} <= {row["lang"] for row in rows} - {
        None
    } | {"und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_accuracy_on_recorded_corpus(spark, recorded):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(recorded)}
    held_out = document_languages(spark, recorded).filter("held_out").collect()
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    masked_rows = [
        make_document(*row[:2], "xx" if is_held_out(row[0], 4, 2) else row[2])
        for row in ROWS
    ]
    result_df = document_languages(spark, write_corpus(tmp_path, documents=masked_rows))
    families = {
        "en": "Germanic",
        "de": "Germanic",
        "fr": "Romance",
        "es": "Romance",
        "el": "el",
    }
    expected = [(doc_id, lang, families[lang]) for doc_id, _, lang, _, _ in ROWS]
    assert to_multiset(result_df, "doc_id", "lang_pred", "family") == to_multiset(
        expected
    )


def test_large_family_uses_pairwise_classifiers_on_full_text(documents):
    model = train_language_model(
        documents(ROWS), {"Latin script": ["de", "en", "es", "fr"]}
    )
    assert [len(family.duels) for family in model.families] == [6, 0]
    rows = [
        make_document(0, generate_text(999, 8, lang).upper(), lang)
        for lang in SYLLABLES
    ]
    rows.append(
        make_document(
            0, generate_text(1, 2000, "en") + generate_text(2, 20_000, "es"), "es"
        )
    )
    predictions = identify_languages(
        with_conflicting_columns(documents(rows)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]


def test_filter_rejects_texts_with_unknown_language(documents):
    valid_rows = [make_document(1, generate_text(999, 30, "fr"), None)]
    valid_rows += [
        make_document(n, generate_text(n, n, "de") + generate_text(n, 300 - n, "es"))
        for n in range(100, 200)
    ]
    invalid_rows = [
        make_document(2, "совсем другие буквы " * 20),
        make_document(3, "1234"),
        make_document(4, None),
    ]
    model = train_language_model(documents(ROWS))
    assert to_multiset(
        filter_by_language_score(documents(valid_rows + invalid_rows), model)
    ) == to_multiset(valid_rows)


def test_training_with_zero_or_one_language(documents):
    rows = [make_document(1, "some words", None), make_document(2, "...", None)]
    empty_model = train_language_model(documents(rows))
    english_model = train_language_model(documents(ROWS[:1]))
    undetermined_df = identify_languages(documents(rows), empty_model)
    assert to_multiset(undetermined_df, "lang_pred", "score") == {("und", 0): 2}
    assert to_multiset(
        identify_languages(documents(rows), english_model), "lang_pred"
    ) == to_multiset([["en"], ["und"]])
    for model in (empty_model, english_model):
        assert to_multiset(
            filter_by_language_score(documents(rows), model)
        ) == to_multiset(rows[:1])
