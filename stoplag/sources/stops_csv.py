"""Stop registry CSV I/O: comma-delimited, optional double quotes, quotes escaped by doubling."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import length_or_zero, null_if_empty
from stoplag.operators.columns import with_column_evaluated_once
from stoplag.operators.picking import get_first_per_key
from stoplag.schemas import STOPS
from stoplag.sources.tables import materialize

_COLUMNS = STOPS.fieldNames()
# Each record is one line, so LF and CR within a value are escaped as Unicode noncharacters.
_QUOTED_FIELD_ESCAPES = {'"': '""', "\n": "\ufdd0", "\r": "\ufdd1"}
# A third noncharacter marks literal IDs that would otherwise be read as missing or as a header.
_LITERAL_ID_MARKER = "\ufdd2"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


class StopsFile(NamedTuple):
    """Valid ``stops``, and ``bad_lines`` with their ``file_name``, ``line_text`` and ``reason``."""

    stops: DataFrame
    bad_lines: DataFrame


def read_stops_csv(spark: SparkSession, path: str) -> StopsFile:
    """Parse a registry file or directory line by line into the eleven string columns.

    The header is optional, but one with different columns or column order raises ValueError.
    Empty fields are read as null unless quoted.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line_text"),
    )
    is_invalid = F.col("status").isin("malformed", "no_id")
    is_header_mismatch = _contains_column_names(F.col("fields")) & (
        F.col("fields") != F.lit(_COLUMNS)
    )
    observation = Observation()
    metrics = F.count_if(is_invalid).alias("bad"), F.count_if(is_header_mismatch).alias(
        "foreign"
    )
    parsed_df = materialize(_with_status(lines).observe(observation, *metrics))
    if observation.get["foreign"]:
        for header in (
            get_first_per_key(parsed_df, ["file_name"], "place")
            .filter(is_header_mismatch)
            .take(1)
        ):
            raise ValueError(
                f"the header of {header.file_name} is not {','.join(_COLUMNS)}"
            )
    columns = (
        F.col("fields")[index].alias(name) for index, name in enumerate(_COLUMNS)
    )
    bad_lines = parsed_df.filter(is_invalid).select(
        "file_name", "line_text", F.col("status").alias("reason")
    )
    stops = parsed_df.filter(F.col("status") == "ok").select(*columns)
    return StopsFile(
        stops.withColumn("stop_id", F.ltrim("stop_id", F.lit(_LITERAL_ID_MARKER))),
        bad_lines if observation.get["bad"] else bad_lines.limit(0),
    )


def write_stops_csv(stops: DataFrame, path: str) -> str:
    """Write the registry so it round-trips through :func:`read_stops_csv`, and return the path."""
    id_prefix = F.when(
        F.col("stop_id").isin("", "stop_id"), _LITERAL_ID_MARKER
    ).otherwise("")
    escaped_df = stops.withColumn("stop_id", F.concat(id_prefix, "stop_id"))
    escaped_df.select(F.concat_ws(",", *map(_quote_field, _COLUMNS))).write.text(path)
    return path


def parse_stop_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text``, adding a ``status`` and, for ``ok`` lines, the registry columns.

    The other statuses are ``blank``, ``malformed``, ``header`` and ``no_id``. Unlike a CSV reader,
    this parses each line independently, so an unclosed quote cannot consume the following lines.
    Empty fields become null.
    """
    valid_fields = F.when(F.col("status") == "ok", F.col("fields"))
    return _with_status(lines).select(
        *lines.columns,
        "status",
        *(
            null_if_empty(valid_fields[index]).alias(name)
            for index, name in enumerate(_COLUMNS)
        ),
    )


def is_header(line: Column) -> Column:
    """Check whether a line looks like a header, even if it doesn't match the registry schema."""
    return _contains_column_names(_split_fields(line))


def _contains_column_names(fields: Column) -> Column:
    return length_or_zero(F.array_intersect(fields, F.lit(_COLUMNS))) > 1


def _with_status(lines: DataFrame) -> DataFrame:
    first_field = F.col("fields")[0]
    status = (
        F.when(F.col("line_text") == "", "blank")
        .when(length_or_zero("fields") != len(STOPS), "malformed")
        .when(first_field == "stop_id", "header")
        .when(null_if_empty(first_field).isNull(), "no_id")
        .otherwise("ok")
    )
    return with_column_evaluated_once(
        lines, "fields", _split_fields(F.col("line_text"))
    ).withColumn("status", status)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    quote_aware_split = F.regexp_extract_all(
        terminated_line, F.lit(_NEXT_FIELD_PATTERN), 1
    )
    return F.transform(
        simple_split.when(terminated_line.rlike(_RECORD_PATTERN), quote_aware_split),
        _unquote_field,
    )


def _quote_field(name: str) -> Column:
    value = F.col(name)
    for character, escaped in _QUOTED_FIELD_ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit(escaped))
    return F.coalesce(F.concat(F.lit('"'), value, F.lit('"')), F.lit(""))


def _unquote_field(field: Column) -> Column:
    value = F.substring(field, 2, F.length(field) - 2)
    for character, escaped in _QUOTED_FIELD_ESCAPES.items():
        value = F.replace(value, F.lit(escaped), F.lit(character))
    return F.when(field.startswith('"'), value).when(field != "", field)
