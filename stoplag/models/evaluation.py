"""Time-based holdout split that excludes the latest data from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplag.functions.times import HOUR, period_index


def get_holdout_cutoff(updates: DataFrame) -> tuple[Column, int]:
    """Return the latest ``ts`` truncated to the UTC hour, and the hours of history before it."""
    hour_bounds = (
        F.zeroifnull(period_index(agg_fn("ts"), HOUR)) for agg_fn in (F.min, F.max)
    )
    first_hour, latest_hour = updates.agg(*hour_bounds).first()
    return F.timestamp_seconds(F.lit(latest_hour * HOUR)), latest_hour - first_hour
