"""Check query plans for the optimizations that keep jobs fast on large, skewed tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from stoplag import catalog, session
from stoplag.operators.joins import BROADCAST_THRESHOLD_KEY, join_stream, lookup_join
from stoplag.operators.running import sum_before, with_running_aggregates
from stoplag.plans import board, delays, routes, stop_reports
from stoplag.schemas import TABLES
from stoplag.sources.tables import read_table, table_path
from stoplag.sources.topics import read_file_stream
from stoplag.streaming import windows
from stoplag.streaming.processor import with_watermark
from tests.support import to_sorted_rows

QUERIES = [job for job in catalog.JOBS.values() if not catalog.writes_output(job)]


def get_query_plan(query, mode: str | bool = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        query.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_no_cross_join_broadcast_hint_or_row_wise_python_udf(spark, awkward, job):
    plan = get_query_plan(job(spark, awkward), "extended")
    assert not re.search(
        "CartesianProduct|NestedLoop|strategy=broadcast|BatchEvalPython", plan
    )


def test_stop_delays_prunes_filters_and_aggregates_before_join(spark, recorded):
    plan = get_query_plan(delays.stop_delays_batch(spark, recorded))
    assert (
        "ReadSchema: struct<stop_id:string,arrival:string,departure:string,ts:timestamp>"
        in plan
    )
    assert "stop_desc" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(ts\), IsNotNull\(stop_id\)]", plan)
    assert plan.index("partial_avg") < plan.index("Join type")


def test_stops_table_is_broadcast_only_below_threshold(spark, recorded, configure):
    assert "BroadcastHashJoin" in get_query_plan(
        delays.stop_delays_batch(spark, recorded)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_query_plan(delays.stop_delays_batch(spark, recorded))


def test_unused_nested_and_message_fields_are_pruned(spark, recorded):
    assert "departure" not in get_query_plan(routes.route_punctuality(spark, recorded))
    assert "stop_lat" not in get_query_plan(board.top_delayed_stops(spark, recorded))


def test_top_n_limit_is_applied_before_shuffle(spark, recorded):
    assert "TakeOrderedAndProject" in get_query_plan(
        board.top_delayed_stops(spark, recorded)
    )
    per_window_plan = get_query_plan(stop_reports.top_stops_per_window(spark, recorded))
    assert "row_number(), 10, Partial" in per_window_plan


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("joined", [delays.stop_delays, windows.heat_timeline])
@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000000", "BuildRight"), ("1", "SortMergeJoin")]
)
def test_finalized_windows_are_never_broadcast(
    spark, recorded, folder, configure, joined, limit, strategy
):
    configure({BROADCAST_THRESHOLD_KEY: limit})
    updates_df = read_file_stream(
        spark, table_path(recorded, "stop_updates"), TABLES["stop_updates"]
    )
    if joined is delays.stop_delays:
        updates_df = with_watermark(updates_df)
    writer = joined(
        updates_df, read_table(spark, recorded, "stops")
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(checkpointLocation=folder("state"))
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 0
    assert re.findall(
        "BuildLeft|BuildRight|SortMergeJoin", get_query_plan(query, False)
    ) == [strategy]


def test_stream_join_salts_hot_key_in_static_table(spark, configure, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    configure(
        {
            BROADCAST_THRESHOLD_KEY: "1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    static_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined_df = join_stream(spark.range(30_000).toDF("key"), static_df, "key")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert to_sorted_rows(joined_df, "id", "key") == to_sorted_rows(static_df)
    assert max(to_sorted_rows(partition_counts_df, "count"))[0] < 30_000 / 10


def test_running_aggregates_split_group_with_identical_timestamps(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    result_df = with_running_aggregates(
        skewed_df, ["key"], ["time", "id"], earlier=sum_before(F.lit(1))
    )
    assert result_df.filter("earlier != id").isEmpty()
    block_counts_df = (
        spark.read.parquet(*result_df.inputFiles()).groupBy("_block").count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 60_000 / 8
