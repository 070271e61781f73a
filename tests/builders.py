"""Builders for the small synthetic datasets used as job inputs in tests."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stoplag.schemas import TABLES
from stoplag.sources.tables import table_path

# 2024-01-01 00:00:00 UTC. Test timestamps are offsets in seconds from this instant.
START_EPOCH_SECONDS = 1_704_067_200


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS, UTC) + timedelta(seconds=seconds)


def event(delay) -> str:
    return json.dumps({"delay": delay}, separators=(",", ":"))


def update(stop_id: str | None, seconds: float, delay=0, **overrides) -> dict:
    """Build a ``stop_updates`` row."""
    row = {"stop_id": stop_id, "arrival": event(delay), "ts": at(seconds)}
    return row | {"received_at": at(seconds)} | overrides


def topic_record(stop_id: str | None, seconds: float, delay=0, **overrides) -> dict:
    """Build an ``update_messages`` row."""
    payload = json.dumps({"stopId": stop_id, "arrival": {"delay": delay}}, indent=2)
    return {
        "topic_partition": 0,
        "msg_offset": 0,
        "ts": at(seconds),
        "payload": payload,
    } | overrides


def message(
    stop_id: str | None, delay: float | None = 0.0, seconds: int = 0, **overrides
) -> dict:
    """Build a result message for the window that starts at ``seconds``."""
    start, end = (
        at(seconds + offset).strftime("%Y-%m-%d %H:%M:%S") for offset in (0, 30)
    )
    defaults = {
        "stop_lat": "60.0",
        "stop_lon": "10.0",
        "window_start": start,
        "window_end": end,
    }
    return {"stopId": stop_id, "avg_arrival_delay": delay} | defaults | overrides


def frame(frame_id: int, *messages: dict | str) -> dict:
    """Build a ``delay_frames`` row. String messages are treated as already serialized."""
    serialized = (msg if isinstance(msg, str) else json.dumps(msg) for msg in messages)
    entries = [
        {"offset": offset, "message": text} for offset, text in enumerate(serialized)
    ]
    return {"frame_id": frame_id, "payload": json.dumps(entries)}


def make_snapshot(
    snapshot_id: int,
    seconds: int | None,
    *entities: dict,
    feed: str = "f",
    mode: str | None = None,
) -> dict:
    """Build a row for any of the snapshot tables."""
    header = {
        "timestamp": None if seconds is None else START_EPOCH_SECONDS + seconds,
        "incrementality": mode,
    }
    row = {
        "snapshot_id": snapshot_id,
        "feed_name": feed,
        "fetched_at": at(seconds or 0),
    }
    return row | {"header": header, "entity": list(entities)}


def trip_entity(trip_id: str, *updates: dict, delay: int | None = None) -> dict:
    trip = {"trip_id": trip_id, "start_date": "20240101"}
    trip_update = {"trip": trip, "stop_time_update": list(updates), "delay": delay}
    return {"id": trip_id, "trip_update": trip_update}


def call(sequence: int | None, stop_id: str | None, delay: int | None) -> dict:
    """Build a stop time update for a trip entity."""
    return {"stop_sequence": sequence, "stop_id": stop_id, "arrival": {"delay": delay}}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files under ``data_dir``. Omitted tables are empty."""
    for name in TABLES:
        rows = tables.get(name, [])
        path = Path(table_path(str(data_dir), name))
        for file_rows in (rows[::2], rows[1::2]):
            land(path, name, *file_rows)
    return str(data_dir)


def land(source_dir: Path, name: str, *rows: dict) -> str:
    """Write rows of the named table to a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, list(rows)), source_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(source_dir)
