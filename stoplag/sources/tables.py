"""Read and write Parquet tables: recorded inputs, job outputs and intermediate results."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.schemas import TABLES, prune_schema
from stoplag.session import get_parallelism
from stoplag.sources.storage import SharedPath, new_shared_path

log = logging.getLogger(__name__)

# Tables of raw text and bytes, which are far more expensive to parse than to shuffle.
_RAW_TABLES = ("feed_polls", "update_messages", "delay_frames")
# A task needs seconds to decode this much compressed data, but Spark's input splits are larger.
_MIN_BYTES_PER_TASK = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *fields: str
) -> DataFrame:
    """Read an input table with its declared schema, optionally pruned to the dotted ``fields``.

    Spark prunes top-level columns automatically but not the fields of an exploded array, so jobs
    that read feed snapshots list the fields they need.
    """
    df = spark.read.schema(prune_schema(TABLES[name], *fields)).parquet(
        table_path(data_dir, name)
    )
    return repartition_for_decoding(df, data_dir, name)


def repartition_for_decoding(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a raw table if its scan would leave most cores idle."""
    if name not in _RAW_TABLES:
        return rows
    size_bytes = SharedPath(rows.sparkSession, table_path(data_dir, name)).size()
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, get_parallelism(rows.sparkSession)
    )
    return (
        rows.repartition(n_partitions)
        if n_partitions > 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES)
        else rows
    )


def read_parquet_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return the job's ``output`` directory, defaulting to a new path in shared storage."""
    output_dir = output or new_shared_path(spark, job)
    log.info("%s writes to %s", job, output_dir)
    return output_dir


def store(rows: DataFrame, path: str, *divided_by: str) -> DataFrame:
    """Write a table partitioned by ``divided_by`` and read it back. Fail if the path exists."""
    rows.write.partitionBy(*divided_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage, so the result survives executor loss."""
    return store(rows, new_shared_path(rows.sparkSession, "intermediate"))


def append_to_quarantine(rejected: DataFrame, path: str) -> int:
    """Append rows that are not already quarantined, and return the total ``rejected`` count."""
    spark = rejected.sparkSession
    with cached(rejected):
        if n_rejected := rejected.count():
            existing_paths = [path] if SharedPath(spark, path).exists() else []
            existing_df = read_parquet_folders(spark, rejected.schema, existing_paths)
            rejected.exceptAll(existing_df).write.parquet(path, mode="append")
            log.warning("%d rows were set aside in %s", n_rejected, path)
    return n_rejected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def save_report(
    spark: SparkSession, path: str, figures: Mapping[str, float | None]
) -> None:
    """Log a run's metrics and write them to a JSON file."""
    log.info("%s: %s", path, figures)
    SharedPath(spark, path).write_text(json.dumps(figures))
