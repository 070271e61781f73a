"""Forecast each stop's mean arrival delay for the next quarter hour."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplag.functions.common import clamp
from stoplag.functions.times import HOUR, MINUTE, QUARTER_HOUR, period_start
from stoplag.models.evaluation import get_holdout_cutoff
from stoplag.models.linear import LinearModel
from stoplag.plans.delays import select_arrival_delays, drop_null_stop_ids
from stoplag.sources.tables import (
    materialize,
    resolve_output_folder,
    read_table,
    save_report,
)

DELAY_LIMIT = 1800.0
FEATURES = ("has_history", "usual_delay", "last_delay", "is_ongoing", "ongoing_delay")

_MAX_PLAUSIBLE_DELAY = HOUR
_HALF_LIFE = 2 * MINUTE
_HISTORY_QUARTERS = 8
_IRLS_ITERATIONS = 2
_MIN_RESIDUAL = 10.0


def build_quarter_hour_examples(updates: DataFrame) -> DataFrame:
    """Build one example per stop and quarter hour, labelled with its ``actual_delay``.

    Features use only data from before the period: the stop's rolling mean delay, its last reported
    delay, and whether that report is recent enough that the same vehicle is likely still en route.
    """
    return _with_features(_aggregate_by_quarter_hour(updates))


def build_examples_with_next_period(updates: DataFrame) -> DataFrame:
    """Like :func:`build_quarter_hour_examples`, plus an unlabelled next-period row per stop."""
    periods = materialize(_aggregate_by_quarter_hour(updates))
    next_start = F.timestamp_seconds(
        F.unix_seconds(F.max("period_start")) + QUARTER_HOUR
    )
    stops = periods.select("stop_id").distinct()
    next_periods = stops.withColumn("period_start", periods.agg(next_start).scalar())
    return _with_features(periods.unionByName(next_periods, allowMissingColumns=True))


def _aggregate_by_quarter_hour(updates: DataFrame) -> DataFrame:
    delay = F.col("delay")
    valid_delay = F.when(
        delay.between(-_MAX_PLAUSIBLE_DELAY, _MAX_PLAUSIBLE_DELAY), delay
    )
    weight = F.pow(2.0, F.pmod(F.unix_seconds("ts"), F.lit(QUARTER_HOUR)) / _HALF_LIFE)
    weighted_mean = F.sum(valid_delay * weight) / F.sum(
        F.when(valid_delay.isNotNull(), weight)
    )
    return (
        select_arrival_delays(drop_null_stop_ids(updates))
        .groupBy("stop_id", period_start("ts", QUARTER_HOUR).alias("period_start"))
        .agg(
            _clamp_delay(F.avg(delay)).alias("actual_delay"),
            _clamp_delay(F.avg(valid_delay)).alias("typical"),
            _clamp_delay(weighted_mean).alias("closing"),
            F.max(F.when(valid_delay.isNotNull(), F.unix_seconds("ts"))).alias(
                "last_report"
            ),
        )
        .filter(F.col("actual_delay").isNotNull())
    )


def _with_features(periods: DataFrame) -> DataFrame:
    window = Window.partitionBy("stop_id").orderBy("period_start")
    rolling_mean = F.avg("typical").over(window.rowsBetween(-_HISTORY_QUARTERS, -1))
    last_delay = F.lag("closing").over(window)
    is_ongoing = (
        F.unix_seconds("period_start") - F.lag("last_report").over(window) <= MINUTE
    )
    values = (
        rolling_mean.isNotNull(),
        rolling_mean,
        last_delay,
        is_ongoing,
        F.when(is_ongoing, last_delay),
    )
    return periods.select(
        "stop_id",
        "period_start",
        "actual_delay",
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in zip(FEATURES, values)
        ),
    )


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Fit a linear model that approximately minimises absolute error; predict 0 if input is empty.

    Delays are heavy-tailed, and ordinary least squares is sensitive to outliers. Iteratively
    reweighted least squares (IRLS) approximates median regression instead, at one pass per fit.
    """
    if examples.isEmpty():
        return LinearModel(0.0)
    estimator = LinearRegression(
        labelCol="actual_delay", weightCol="trust", solver="normal", regParam=0.01
    )
    weight = F.lit(1.0)
    for _ in range(1 + _IRLS_ITERATIONS):
        model = LinearModel.fit(
            estimator, examples.withColumn("trust", weight), FEATURES
        )
        weight = 1 / F.greatest(
            F.abs(F.col("actual_delay") - model.value()), F.lit(_MIN_RESIDUAL)
        )
    return model


def predict_delays(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted_delay`` to the examples and drop the feature columns."""
    return examples.withColumn("predicted_delay", _clamp_delay(model.value())).drop(
        *FEATURES
    )


def _clamp_delay(delay: Column) -> Column:
    return clamp(delay, -DELAY_LIMIT, DELAY_LIMIT)


def forecast_stop_delays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all but the latest hour and forecast that hour.

    Writes ``model.json`` and a ``report.json`` with the mean absolute error of the model and of a
    baseline that always predicts the training median.
    """
    folder = resolve_output_folder(spark, output, "delay-forecast")
    updates = read_table(spark, data_dir, "stop_updates")
    examples = materialize(build_quarter_hour_examples(updates))
    cutoff, _ = get_holdout_cutoff(updates)
    is_holdout = F.col("period_start") >= cutoff
    training = examples.filter(~is_holdout)
    model = fit_forecast(training)
    model.save(spark, f"{folder}/model.json")

    predictions = predict_delays(examples.filter(is_holdout), model)
    median = training.agg(F.percentile_approx("actual_delay", 0.5)).scalar()
    metrics = predictions.withColumn("median", median).agg(
        F.count("*").alias("n_test_examples"),
        F.avg(F.abs(F.col("actual_delay") - F.col("predicted_delay"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("actual_delay") - F.col("median"))).alias("baseline_error"),
    )
    save_report(spark, f"{folder}/report.json", metrics.first().asDict())
    return predictions


def forecast_coming_delays(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Forecast each stop's arrival delay for the quarter hour after the last recorded one.

    Loads the model from ``model_file`` if given; otherwise fits one on the full history.
    """
    examples = materialize(
        build_examples_with_next_period(read_table(spark, data_dir, "stop_updates"))
    )
    is_next_period = F.col("actual_delay").isNull()
    if model_file:
        model = LinearModel.load(spark, model_file)
    else:
        model = fit_forecast(examples.filter(~is_next_period))
    return predict_delays(examples.filter(is_next_period), model).drop("actual_delay")
