"""Build a deduplicated, redacted, mixed and tokenised training set from raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stoplag.llm import stages
from stoplag.llm.corpus import read_corpus_table
from stoplag.sources.storage import new_shared_path
from stoplag.sources.tables import store

STAGES = [
    ("language_id", stages.filter_languages),
    ("simhash_near_dedup", stages.deduplicate),
    ("secret_scan", stages.redact_secrets),
    ("source_mix", stages.mix),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), new_shared_path(spark, name))
    return docs
