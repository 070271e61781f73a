"""Helpers for comparing results and running DuckDB reference queries."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stoplag.schemas import TABLES
from stoplag.sources.tables import table_path


def list_table_files(data_dir: str, name: str) -> list[Path]:
    """List the Parquet files of a table stored as a single file or a directory."""
    path = Path(table_path(data_dir, name))
    return sorted(path.glob("*.parquet")) if path.is_dir() else [path]


def find_referenced_tables(sql: str) -> list[str]:
    """Return the names of the input tables that appear in a SQL query."""
    return [name for name in TABLES if re.search(rf"\b{name}\b", sql)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in find_referenced_tables(sql):
            files = [str(file) for file in list_table_files(data_dir, name)]
            connection.read_parquet(files, hive_partitioning=False).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to Unix epoch seconds."""
    table = _to_arrow(result)
    values = (_to_python_values(table[name]) for name in columns or table.column_names)
    return sorted(zip(*values), key=sort_key)


def sort_key(row: tuple) -> tuple:
    """Return a null-safe sort key. Floats only break ties, as they may have rounding errors."""
    keys = [(value is None, 0 if value is None else value) for value in row]
    non_float_keys = [
        (False, 0) if isinstance(value, float) else key for key, value in zip(keys, row)
    ]
    return (*non_float_keys, *keys)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point error."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"extra rows {list(extra)[:3]}, missing rows {list(missing)[:3]}"
        )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def great_circle_distance_metres(
    point1: tuple[float, float], point2: tuple[float, float]
) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Compute connected components by merging node sets along each edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_python_values(values: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(values.type):
        return values.to_pylist()
    epoch_micros = values.cast(pa.int64()).to_pylist()
    return [ts and (ts / 1e6 if ts % 10**6 else ts // 10**6) for ts in epoch_micros]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
