"""Pipeline stages that transform raw documents into token ids.

Each stage takes a Spark session, the remaining documents and the data directory (unused here).
All but the last return exactly the ``documents`` schema, ignoring any extra input columns. No
stage requires ids to be non-null or unique, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.llm.corpus import conform_to_schema
from stoplag.llm.language_id import filter_by_language_score, train_language_model
from stoplag.llm.mixing import mix_documents, cycle_weights
from stoplag.llm.queries import SOURCE_WEIGHTS
from stoplag.llm.secret_scan import ScanLedger, mask_secrets, scan_secrets
from stoplag.llm.simhash import drop_near_duplicates
from stoplag.llm.tokenization import encode, load_piece_model


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language identifier on the documents and drop those with a low confidence score.

    Null texts and texts without letters are dropped. A null ``lang`` is allowed and stays null.
    """
    docs = conform_to_schema(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Texts without words share one cluster."""
    return drop_near_duplicates(conform_to_schema(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. Rows with no secrets or null text are unchanged."""
    scanned = scan_secrets(conform_to_schema(docs), ScanLedger(spark))
    masked = scanned.withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return conform_to_schema(masked.withColumn("n_chars", n_chars))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents to each source's target share. Upsampled copies keep their ids."""
    return mix_documents(conform_to_schema(docs), cycle_weights(*SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with token ids and check that they decode to the original text."""
    encoded = encode(conform_to_schema(docs), load_piece_model(spark), verify=True)
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )
