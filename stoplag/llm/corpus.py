"""Corpus table schemas and helpers for row hashing, holdout splits, replication and sampling."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.operators.running import sum_before, with_running_aggregates
from stoplag.sources.tables import materialize, table_path

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def conform_to_schema(df: DataFrame, table: str = "documents") -> DataFrame:
    """Select, order and cast columns to match the schema of ``table``."""
    return df.select(
        *(F.col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS[table].items())
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is null for a null id, which excludes the row from both the training and test sets.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def row_key(*columns: str) -> Column:
    """Return a non-null hash that is identical for rows with equal values in all ``columns``."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def replicate_rows(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each distinct row ``copies`` times, looked up by ``row_key`` in ``copy_counts``.

    Operators compute the counts on narrow tables and apply them here, so the text is shuffled only
    once. Ids are not used as the join key because they may be null or duplicated.
    """
    keyed = df.select(row_key(*df.columns).alias("row_key"), F.struct("*").alias("row"))
    deduplicated = keyed.groupBy("row_key").agg(F.first("row").alias("row"))
    joined = deduplicated.join(copy_counts.select("row_key", "copies"), "row_key")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return joined.select("row", repeats).select("row.*")


def collect_training_sample(
    docs: DataFrame,
    add_label: Callable[[DataFrame], DataFrame],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Collect a stratified sample of distinct, untruncated, labelled texts.

    ``add_label`` adds a ``label`` column, and documents with a null label are dropped. The total
    ``max_rows`` and ``max_bytes`` limits are split evenly across labels, and ``weight`` is the
    number of texts that each sampled text represents. Sampling uses text hashes, so it is
    deterministic and shuffles only the selected texts.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = docs.withColumns(
        {"draw": F.xxhash64(text), "n_bytes": F.octet_length(text)}
    )
    labelled = add_label(hashed.drop("text")).filter(F.col("label").isNotNull())
    candidates = materialize(labelled.select("label", "draw", "n_bytes").distinct())
    label_counts = materialize(
        candidates.groupBy("label").agg(F.count("*").alias("available"))
    )
    n_labels = max(label_counts.count(), 1)
    rows_per_label = max_rows // n_labels
    bytes_per_label = max_bytes // n_labels

    eligible = candidates.filter(F.col("n_bytes") <= bytes_per_label)
    ranked = with_running_aggregates(
        eligible,
        ["label"],
        ["draw"],
        rank=sum_before(F.lit(1)),
        before=sum_before("n_bytes"),
    )
    within_limits = (F.col("rank") < rows_per_label) & (
        F.col("before") + F.col("n_bytes") <= bytes_per_label
    )
    selected = materialize(
        ranked.filter(within_limits).select("label", "draw", "n_bytes")
    )
    sample_counts = selected.groupBy("label").count().join(label_counts, "label")
    weights = sample_counts.select(
        "label", (F.col("available") / F.col("count")).alias("weight")
    )
    texts = hashed.select("draw", "n_bytes", F.make_valid_utf8(text).alias("text"))
    sample = texts.join(
        F.broadcast(selected.join(weights, "label")), ["draw", "n_bytes"]
    )
    table = sample.select("draw", "label", "weight", "text").distinct().toArrow()
    return table.sort_by([("draw", "ascending"), ("label", "ascending")]).drop_columns(
        "draw"
    )
