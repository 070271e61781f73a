"""Detect delay anomalies by scoring window averages against per-stop baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplag.models.evaluation import get_holdout_cutoff
from stoplag.operators.running import compute_exact_medians
from stoplag.plans.delays import compute_arrival_averages
from stoplag.sources.tables import materialize, resolve_output_folder, read_table, store

MIN_HISTORY_WINDOWS = 10
MIN_SPREAD = 15.0
ANOMALY_THRESHOLD = 3.5

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# A history of this many hours has at most 120,000 windows per stop, which easily fit in one task.
_SHORT_HISTORY_HOURS = 1000


def usual_delays(averages: DataFrame, short_history: bool = False) -> DataFrame:
    """Compute the median and ``spread`` of the window averages for each stop with enough history.

    The spread is the median absolute deviation (MAD), which is robust to past disruptions. Both
    medians are exact. A stop's averages are moved to a single partition only when ``short_history``
    is set, which takes one shuffle.
    """
    deviation = F.abs(F.col("avg_delay") - F.col("usual_delay"))
    if short_history:
        baseline = F.median("avg_delay").over(Window.partitionBy("stop_id"))
        stats = (
            averages.withColumn("usual_delay", baseline)
            .groupBy("stop_id", "usual_delay")
            .agg(F.median(deviation).alias("median"), F.count("*").alias("count"))
        )
    else:
        averages = materialize(averages)
        medians = compute_exact_medians(averages, "stop_id", F.col("avg_delay"))
        baseline = materialize(
            medians.select("stop_id", F.col("median").alias("usual_delay"))
        )
        deviations = compute_exact_medians(
            averages.join(baseline, "stop_id"), "stop_id", deviation
        )
        stats = baseline.join(deviations, "stop_id")
    return stats.filter(F.col("count") >= MIN_HISTORY_WINDOWS).select(
        "stop_id",
        "usual_delay",
        F.greatest("median", F.lit(MIN_SPREAD)).alias("spread"),
        F.col("count").alias("n_windows"),
    )


def score_anomalies(averages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute a robust z-score for each window average against its stop's baseline delay."""
    score = (F.col("avg_delay") - F.col("usual_delay")) / (
        F.col("spread") * _MAD_TO_STDDEV
    )
    return averages.join(baseline, "stop_id").select(
        *averages.columns,
        "usual_delay",
        "spread",
        score.alias("score"),
        (F.abs(score) > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def delay_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each stop's baseline delay, then score the latest hour's windows against it."""
    updates = read_table(spark, data_dir, "stop_updates")
    cutoff, history_hours = get_holdout_cutoff(updates)
    is_recent = F.col("ts") >= cutoff
    history = compute_arrival_averages(updates.filter(~is_recent))
    baseline = usual_delays(
        history, short_history=history_hours <= _SHORT_HISTORY_HOURS
    )
    saved_baseline = store(
        baseline, resolve_output_folder(spark, output, "usual-delays")
    )
    return score_anomalies(
        compute_arrival_averages(updates.filter(is_recent)), saved_baseline
    )
