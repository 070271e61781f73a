"""Predict from a trip run's first report whether it will end late."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import clamp
from stoplag.functions.times import MINUTE, from_unix_seconds
from stoplag.models.linear import LinearModel
from stoplag.plans.routes import ARRIVAL_FIELDS, extract_arrival_reports
from stoplag.plans.stop_reports import LATE_ABOVE
from stoplag.sources.snapshots import RUN_KEY, UPDATE_ORDER, read_trip_snapshots
from stoplag.sources.tables import materialize, resolve_output_folder, save_report

FEATURES = ("nearest_delay", "furthest_delay")
HOLDOUT_SECONDS = 90 * MINUTE

_FEATURE_LIMIT = 15 * MINUTE


def build_trip_run_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example per run with its ``first_seen`` time, ``ended_late`` label and features.

    The features are the expected delays at the nearest and furthest stops in its first report.
    """

    def get_first_reported_delay(stop_order: Column) -> Column:
        delay = F.min_by("delay", F.struct("header_time", stop_order, "delay"))
        return clamp(delay, -_FEATURE_LIMIT, _FEATURE_LIMIT)

    sequence = F.col("stop_sequence")
    return (
        extract_arrival_reports(snapshots)
        .groupBy(*RUN_KEY)
        .agg(
            from_unix_seconds(F.min("header_time")).alias("first_seen"),
            (F.max_by("delay", F.struct(sequence, *UPDATE_ORDER)) > LATE_ABOVE).alias(
                "ended_late"
            ),
            get_first_reported_delay(sequence).alias("nearest_delay"),
            get_first_reported_delay(-sequence).alias("furthest_delay"),
        )
    )


def fit_lateness(examples: DataFrame) -> LinearModel:
    """Fit the log odds of ending late, using the smoothed base rate if either class is missing."""
    n_late, n_on_time = _count_outcomes(examples)
    if not (n_late and n_on_time):
        return LinearModel(math.log((n_late + 1) / (n_on_time + 1)))
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    return LinearModel.fit(estimator, _with_label(examples), FEATURES)


def predict_late_probabilities(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``late_probability`` to the examples and drop the feature columns."""
    return examples.withColumn(
        "late_probability", 1 / (1 + F.exp(-model.value()))
    ).drop(*FEATURES)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the predictions, or None if either class is missing."""
    if not all(_count_outcomes(predictions)):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    return evaluator.evaluate(_with_label(predictions))


def _count_outcomes(runs: DataFrame) -> tuple[int, int]:
    return tuple(
        runs.agg(F.count_if("ended_late"), F.count_if(~F.col("ended_late"))).first()
    )


def _with_label(runs: DataFrame) -> DataFrame:
    return runs.withColumn("label", F.col("ended_late").cast("double"))


def predict_late_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the earlier runs and score those first seen in the last 90 minutes.

    Writes ``model.json`` and a ``report.json`` with the ROC AUC on the holdout runs.
    """
    folder = resolve_output_folder(spark, output, "late-trips")
    snapshots = read_trip_snapshots(spark, data_dir, *ARRIVAL_FIELDS)
    examples = materialize(build_trip_run_examples(snapshots))
    max_timestamp = snapshots.agg(F.max("header.timestamp")).first()[0] or 0
    is_holdout = F.unix_seconds("first_seen") >= max_timestamp - HOLDOUT_SECONDS
    model = fit_lateness(examples.filter(~is_holdout))
    model.save(spark, f"{folder}/model.json")
    predictions = predict_late_probabilities(examples.filter(is_holdout), model)
    save_report(
        spark, f"{folder}/report.json", {"area_under_roc": area_under_roc(predictions)}
    )
    return predictions
