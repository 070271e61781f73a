"""Shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INTEGER_PATTERN = r"\A-?+\d++\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+\z"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def length_or_zero(array_col: ColumnOrName) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def count_at_most(sorted_array: ColumnOrName, limit: ColumnOrName) -> Column:
    """Count the elements <= ``limit`` in an ascending array using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, candidate - 1) <= to_column(limit), candidate
        ).otherwise(count)

    highest_bit = F.zeroifnull(F.log2(F.array_size(sorted_array) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def to_integer(text: Column, kind: str = "int") -> Column:
    """Parse digits with an optional minus sign as an integer; null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def to_number(text: Column) -> Column:
    """Parse an optionally space-padded decimal as a double; null for NaN or invalid input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
