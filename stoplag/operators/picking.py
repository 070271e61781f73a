"""Deduplicate by key and select top-N rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key.

    Unlike a ranking window, partial aggregation shuffles only one row per key from each task, so
    hot keys cause no skew. Applying it to its own output plus newer rows performs an upsert.
    """
    return _select_row_per_key(df, keys, F.max_by, order)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key; see :func:`get_last_per_key`."""
    return _select_row_per_key(df, keys, F.min_by, order)


def get_top_n(
    df: DataFrame, n: int, *order: ColumnOrName, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, overall or ``per`` group, with 1-based ``top_rank``.

    Each task emits only its local top ``n`` rows per group, so no group is sorted in full.
    """
    candidates = df if per else df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.withColumn("top_rank", rank).filter(F.col("top_rank") <= n)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )
