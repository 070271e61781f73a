"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stoplag.session import get_parallelism
from stoplag.sources.tables import materialize

# Config key for the maximum uncompressed table size to broadcast in a stream-static join.
BROADCAST_THRESHOLD_KEY = "spark.stoplag.stream.broadcastBytes"
_DEFAULT_BROADCAST_THRESHOLD = 32 * 2**20
_BYTES_PER_FIELD = 8
# A task can join this many rows for one key without becoming a straggler.
_ROWS_PER_KEY = 1000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that was just aggregated by the join key.

    AQE splits skewed partitions only if both sides come directly from a shuffle, and an aggregate
    on the join key is not reshuffled. Passing the lookup through a generator hides its partitioning
    and forces that shuffle, unless it is small enough for Spark to broadcast.
    """
    return df.join(lookup.select(F.inline(F.array(F.struct("*")))), on, how)


def merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that scale with the transit network, broadcasting neither.

    Spark estimates table size from file size. Timetables compress so well that millions of rows
    can fall under the broadcast threshold, and would be collected and hashed in one process.
    """
    return left.join(right.hint("merge"), on, how)


def join_stream(stream: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join a stateful stream to a snapshot of a table, broadcasting the table only if it is small.

    Spark estimates stream size from a micro-batch's input, so it would broadcast a nearly empty
    batch that closes all open windows. It also does not handle skew in stateful streams. The table
    is therefore measured as it is materialized, and salted if it is too large to broadcast.
    """
    observation = Observation()
    row_bytes = sum(
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in table.columns
    )
    total_bytes = F.zeroifnull(F.sum(row_bytes + _BYTES_PER_FIELD * len(table.columns)))
    indexed = table.withColumn("_row", F.monotonically_increasing_id())
    snapshot = materialize(indexed.observe(observation, total_bytes.alias("bytes")))
    threshold = int(
        table.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, None)
        or _DEFAULT_BROADCAST_THRESHOLD
    )
    if observation.get["bytes"] <= threshold:
        return stream.join(F.broadcast(snapshot.drop("_row")), key)

    # At most n_tasks keys can each exceed one task's share of the rows.
    n_tasks = get_parallelism(table.sparkSession)
    key_counts = snapshot.groupBy(key).count().filter(F.col("count") > _ROWS_PER_KEY)
    hot_keys = [row[key] for row in key_counts.orderBy(F.desc("count")).take(n_tasks)]
    n_salts = F.when(F.col(key).isin(hot_keys), n_tasks).otherwise(1).cast("long")
    salted_table = snapshot.withColumn("_salt", F.col("_row") % n_salts).hint("merge")
    salted_stream = stream.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_stream.join(salted_table, [key, "_salt"]).drop("_row", "_salt")
