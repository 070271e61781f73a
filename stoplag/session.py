"""Spark session setup and default configuration tuned for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_PER_TASK = 4

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code instead of recompiling it for every streaming query and restart.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_LOCAL_CONF = {
    # Opening a local file is cheap, so even a small one may be scanned by several tasks.
    "spark.sql.files.openCostInBytes": "512k",
}
_STREAMING_CONF = {
    # Merge a high-volume stop's session windows before the shuffle, as in partial aggregation.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_LOCAL_STREAMING_CONF = {
    # The default manager starts a shell process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_CLUSTER_STREAMING_CONF = {
    # Keep window state off-heap, and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with defaults for options not set by ``settings`` or the cluster."""
    builder = SparkSession.builder.appName("stoplag").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    deployment_conf = _LOCAL_CONF if is_local(spark) else _adaptive_shuffle_conf(spark)
    _apply_conf(
        spark,
        _filter_unset_conf(
            spark, _COMMON_CONF | deployment_conf | _shuffle_partitions_conf(spark)
        ),
    )
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for options that the session has not set.

    Every partition commits its own state after each micro-batch, so local mode caps shuffle
    partitions at one per core.
    """
    if is_local(spark):
        settings = _filter_unset_conf(spark, _STREAMING_CONF | _LOCAL_STREAMING_CONF)
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), get_parallelism(spark))
        )
    else:
        settings = _filter_unset_conf(
            spark,
            _STREAMING_CONF | _CLUSTER_STREAMING_CONF | _shuffle_partitions_conf(spark),
        )
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    _apply_conf(spark, settings)
    try:
        yield
    finally:
        _apply_conf(spark, previous_conf)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for cluster executors that have not started yet."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def _shuffle_partitions_conf(spark: SparkSession) -> dict[str, str]:
    return {_SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark))}


def _adaptive_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Use a high initial partition count: AQE can coalesce but not split aggregation partitions."""
    num_partitions = _INITIAL_PARTITIONS_PER_TASK * get_parallelism(spark)
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def _apply_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
