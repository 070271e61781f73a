"""Cluster stops by their hourly delay profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import clamp
from stoplag.functions.times import utc_hour
from stoplag.plans.delays import select_arrival_delays, drop_null_stop_ids
from stoplag.sources.tables import materialize, resolve_output_folder, read_table, store

NUM_CLUSTERS = 5
DELAY_LIMIT = 600


def build_hourly_profiles(updates: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each stop's ``profile`` array and the UTC hours of day its elements correspond to.

    Each element is the stop's mean arrival delay in that hour; missing hours use its overall mean.
    """
    per_hour = (
        select_arrival_delays(drop_null_stop_ids(updates))
        .groupBy("stop_id", utc_hour("ts").alias("hour"))
        .agg(
            F.count("delay").alias("delays"),
            F.sum(clamp("delay", -DELAY_LIMIT, DELAY_LIMIT)).alias("total"),
        )
        .filter(F.col("delays") > 0)
    )
    hour_and_mean = F.struct("hour", F.col("total") / F.col("delays"))
    per_stop = materialize(
        per_hour.groupBy("stop_id").agg(
            F.map_from_entries(F.collect_list(hour_and_mean)).alias("by_hour"),
            (F.sum("total") / F.sum("delays")).alias("overall"),
        )
    )
    distinct_hours = per_stop.select(F.explode(F.map_keys("by_hour"))).distinct()
    hours = sorted(hour for (hour,) in distinct_hours.collect())
    means = (
        F.coalesce(F.try_element_at("by_hour", F.lit(hour)), "overall")
        for hour in hours
    )
    profile = F.array(*means).cast("array<double>")
    return per_stop.select("stop_id", profile.alias("profile")), hours


def with_cluster_id(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each profile a ``cluster_id`` using k-means."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(k=n_clusters, predictionCol="cluster_id", seed=1, tol=0.5).fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def compute_centroids(clustered: DataFrame, hours: list[int]) -> DataFrame:
    """Return each cluster's size and ``centre``, the mean profile of its stops over ``hours``."""
    means = (F.avg(F.col("profile")[index]) for index in range(len(hours)))
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_stops"),
        F.lit(hours).cast("array<int>").alias("hours"),
        F.array(*means).cast("array<double>").alias("centre"),
    )


def _euclidean_distance(left: str, right: str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_stop_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the stops into five clusters by hourly delay profile and save the centroids."""
    profiles, hours = build_hourly_profiles(read_table(spark, data_dir, "stop_updates"))
    clustered = with_cluster_id(profiles)
    folder = resolve_output_folder(spark, output, "stop-profiles")
    centroids = store(compute_centroids(clustered, hours), folder)
    # Safe to broadcast: there is one row per cluster, regardless of the number of stops.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "stop_id",
        "profile",
        "cluster_id",
        _euclidean_distance("profile", "centre").alias("centre_distance"),
    )
