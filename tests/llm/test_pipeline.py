"""Per-stage and end-to-end tests for the corpus pipeline. The password is a dummy value."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stoplag.llm.corpus import TABLE_SCHEMAS
from stoplag.llm.tokenization import decode, load_piece_model
from tests.llm.corpora import (
    to_multiset,
    make_document,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCS = [
    make_document(i, generate_text(i, 300, lang), lang, "ab"[i % 3 == 0])
    for i, lang in enumerate(["en", "de", "fr", "es"] * 15)
]
DOC_WITH_SECRET = make_document(
    100, generate_text(100, 300) + " password=made-up-word end", source="b"
)
NON_ALPHABETIC_DOCS = [make_document(101, "123 456"), make_document(102, None)]
DUPLICATE_DOCS = [
    make_document(103, CLEAN_DOCS[0][1]),
    make_document(104, CLEAN_DOCS[4][1].upper()),
    CLEAN_DOCS[8],
]


@pytest.mark.parametrize("tables", ["awkward_corpus", "empty_corpus", "null_corpus"])
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = STAGES[name](spark, with_conflicting_columns(docs_df), data_dir)
    if name == "sentencepiece":
        assert to_multiset(result_df, "doc_id", "lang", "source") == to_multiset(
            docs_df, "doc_id", "lang", "source"
        )
    else:
        assert result_df.dtypes == list(TABLE_SCHEMAS["documents"].items())
        assert set(to_multiset(result_df)) <= set(to_multiset(docs_df))


def test_cleaning_stages_change_only_targeted_rows(spark, documents):
    def run_stage(name: str, rows: list[tuple]) -> Counter:
        return to_multiset(STAGES[name](spark, documents(rows), ""))

    assert run_stage(
        "language_id", CLEAN_DOCS + DUPLICATE_DOCS + NON_ALPHABETIC_DOCS
    ) == to_multiset(CLEAN_DOCS + DUPLICATE_DOCS)
    assert run_stage("simhash_near_dedup", CLEAN_DOCS + DUPLICATE_DOCS) == to_multiset(
        CLEAN_DOCS
    )
    redacted_doc = make_document(
        100, DOC_WITH_SECRET[1].replace("made-up-word", "[REDACTED]"), source="b"
    )
    assert run_stage(
        "secret_scan", [*CLEAN_DOCS, *NON_ALPHABETIC_DOCS, DOC_WITH_SECRET]
    ) == to_multiset([*CLEAN_DOCS, *NON_ALPHABETIC_DOCS, redacted_doc])


def test_pipeline_output_decodes_to_cleaned_and_mixed_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[*CLEAN_DOCS, DOC_WITH_SECRET, *NON_ALPHABETIC_DOCS, *DUPLICATE_DOCS],
    )
    rows = decode(
        corpus_pipeline.run(spark, data_dir), load_piece_model(spark)
    ).collect()
    expected_texts = {
        row[0]: row[1].replace("made-up-word", "[REDACTED]")
        for row in (*CLEAN_DOCS, DOC_WITH_SECRET)
    }
    assert all(row.text == expected_texts[row.doc_id] for row in rows)
    assert 100 in {row.doc_id for row in rows}
    n_words = Counter()
    for row in rows:
        n_words[row.source] += len(split_words(row.text))
    assert n_words == pytest.approx({"a": 6100, "b": 12_200}, abs=155)
