"""Queries that apply an operator to a table in a data directory, with one result per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.llm import quality, secret_rules
from stoplag.llm.corpus import held_out, read_corpus_table
from stoplag.llm.embedding_dedup import cluster_by_embedding
from stoplag.llm.language_id import identify_languages, train_language_model
from stoplag.llm.lm_scoring import score_documents
from stoplag.llm.mixing import plan_source_mix, cycle_weights
from stoplag.llm.secret_scan import ScanLedger, scan_secrets
from stoplag.llm.simhash import cluster_by_simhash
from stoplag.llm.tokenization import encode, load_piece_model
from stoplag.llm.toxicity import score_toxicity, train_toxicity_model
from stoplag.llm.warc import read_archives, resolve_revisits, write_archives
from stoplag.sources.tables import resolve_output_folder, table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, load_piece_model(spark, model), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Base-rule spans cover the full match, so an assignment's span starts at the variable name.
    If ``ledger`` points to the ledger directory of a previous run, only new texts are scanned.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        docs, ScanLedger(spark, ledger), secret_rules.REPORT_RULES
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, cycling source weights through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix = plan_source_mix(docs, cycle_weights(*SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with word-frequency and PPM models trained on 90% of the documents."""
    docs = _read_with_holdout_flag(spark, data_dir, folds=10, fold=0).drop("lang")
    return score_documents(docs, ~F.col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return cluster_by_simhash(docs).select("doc_id", hex_fingerprint, "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster, flagging cluster representatives as ``kept``."""
    clusters = cluster_by_embedding(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return clusters.withColumn(
        "kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    base_failed = F.arrays_overlap("failed_rules", F.lit(list(quality.BASE_RULES)))
    return quality.evaluate_quality(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and flag toxic sentences, training on two thirds of the labels."""
    docs = _read_with_holdout_flag(spark, data_dir, folds=3, fold=1)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs.filter("NOT held_out"), labels)
    )
    spans = F.transform(
        "offending", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _read_with_holdout_flag(spark, data_dir, folds=4, fold=2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output``, then read back the record metadata."""
    archive_dir = resolve_output_folder(spark, output, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def _read_with_holdout_flag(
    spark: SparkSession, data_dir: str, folds: int, fold: int
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", "text", "lang", held_out(folds, fold).alias("held_out")
    )
