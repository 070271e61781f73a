"""Add and reshape columns without re-evaluating their expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stoplag.functions.common import ColumnOrName
from stoplag.functions.json_text import unwrap_envelope, parse_in_envelope


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    would parse the same JSON several times. Spark never inlines the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_parsed_json(
    df: DataFrame, name: str, text: ColumnOrName, schema: DataType
) -> DataFrame:
    """Parse ``text`` into a column; null unless it is one JSON value matching ``schema``."""
    parsed = with_column_evaluated_once(df, name, parse_in_envelope(text, schema))
    return parsed.withColumn(name, unwrap_envelope(name))


def unpivot_nonzero_counts(
    df: DataFrame, count_cols: Iterable[str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``count_cols`` into ``label_col`` and ``value_col``, dropping zeros and nulls."""
    count_cols = list(count_cols)
    pairs = (
        F.struct(
            F.lit(name).alias(label_col), F.col(name).cast("long").alias(value_col)
        )
        for name in count_cols
    )
    id_cols = (name for name in df.columns if name not in count_cols)
    return df.select(*id_cols, F.inline(F.array(*pairs))).filter(F.col(value_col) > 0)
