"""Build the board (the current result per stop) and the dashboard table and caption derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.display import delay_or_zero, delay_text, vehicle_label
from stoplag.operators.picking import get_first_per_key, get_last_per_key, get_top_n
from stoplag.operators.running import min_after, sum_before, with_running_aggregates
from stoplag.plans.delays import STOP_DETAIL_COLUMNS, drop_null_stop_ids
from stoplag.sources.result_messages import (
    RESULT_COLUMNS,
    decode_result_messages,
    extract_frame_messages,
)
from stoplag.sources.tables import resolve_output_folder, read_table, store

TOP_STOPS = 10


def frames_to_entries(
    frames: DataFrame, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Convert frame messages to board entries, dropping those with a null stop ID."""
    return drop_null_stop_ids(extract_frame_messages(frames, columns)).select(
        *columns, "frame_id", "frame_pos"
    )


def topic_records_to_entries(records: DataFrame) -> DataFrame:
    """Convert result topic records to board entries, treating each window as one frame."""
    frame_columns = {"frame_id": F.unix_seconds("window_start"), "frame_pos": F.lit(0)}
    return drop_null_stop_ids(decode_result_messages(records)).withColumns(
        frame_columns
    )


def latest_frame_wins(entries: DataFrame) -> DataFrame:
    """Keep each stop's first message in the latest frame containing it, regardless of window."""
    return get_last_per_key(entries, ["stop_id"], *_recency_order())


def latest_window_wins(entries: DataFrame) -> DataFrame:
    """Keep the first entry of each stop's latest window, so resent frames cannot restore stale rows."""
    return _keep_latest_window(entries, "frame_id", "frame_pos")


def newest_result_wins(entries: DataFrame) -> DataFrame:
    """Keep each stop's latest window, resolving duplicate registry rows by ascending stop name."""
    return _keep_latest_window(entries, F.isnull("stop_name"), *STOP_DETAIL_COLUMNS)


def most_delayed(board: DataFrame, count: int = TOP_STOPS) -> DataFrame:
    """Return the top stops by arrival delay, formatted for display. Ties keep the board's order."""
    sort_keys = (delay_or_zero("avg_arrival_delay"), *_recency_order())
    return get_top_n(
        board, count, *(key.desc() for key in sort_keys), "stop_id"
    ).select(
        "top_rank",
        "stop_id",
        "stop_name",
        "avg_arrival_delay",
        *_display_text_columns(),
    )


def caption(board: DataFrame) -> DataFrame:
    """Summarize the board in one row: stop count, oldest entry's window and overall time range."""
    oldest_entry = F.min_by(
        F.struct("window_start", "window_end"), F.struct(*_recency_order())
    )
    return board.agg(
        F.count("*").alias("n_stops"),
        oldest_entry["window_start"].alias("shown_window_start"),
        oldest_entry["window_end"].alias("shown_window_end"),
        F.min("window_start").alias("min_window_start"),
        F.max("window_end").alias("max_window_end"),
    )


def build_version_history(entries: DataFrame) -> DataFrame:
    """Build the board's SCD Type 2 history, with each row valid over ``[from_frame, to_frame)``."""
    projected = entries.select(
        "stop_id", "frame_id", "frame_pos", "window_start", "avg_arrival_delay"
    )
    versions = with_running_aggregates(
        get_first_per_key(projected, ["stop_id", "frame_id"], "frame_pos"),
        keys=["stop_id"],
        order=["frame_id"],
        to_frame=min_after("frame_id"),
        n_earlier=sum_before(F.lit(1)),
    )
    return versions.select(
        "stop_id",
        F.col("frame_id").alias("from_frame"),
        "to_frame",
        (F.col("n_earlier") + 1).alias("version_no"),
        "window_start",
        "avg_arrival_delay",
    )


def get_board_as_of(history: DataFrame, frame_id: int) -> DataFrame:
    """Return the :func:`build_version_history` rows that were current after the given frame."""
    not_superseded = F.col("to_frame").isNull() | (F.col("to_frame") > frame_id)
    return history.filter((F.col("from_frame") <= frame_id) & not_superseded)


def _keep_latest_window(entries: DataFrame, *tiebreakers: Column | str) -> DataFrame:
    valid_entries = entries.filter(F.col("window_start").isNotNull())
    return get_first_per_key(
        valid_entries, ["stop_id"], -F.unix_micros("window_start"), *tiebreakers
    )


def _recency_order() -> list[Column]:
    return [F.col("frame_id"), -F.col("frame_pos")]


def _display_text_columns() -> list[Column]:
    return [
        delay_text("avg_arrival_delay").alias("delay_text"),
        vehicle_label("vehicle_type").alias("vehicle_label"),
    ]


def read_recorded_board(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the board after all recorded frames, with only the requested result ``columns``."""
    frames = read_table(spark, data_dir, "delay_frames")
    return latest_frame_wins(frames_to_entries(frames, ["stop_id", *columns]))


def top_delayed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stops by current arrival delay, with delay text and vehicle label."""
    board = read_recorded_board(
        spark, data_dir, "stop_name", "vehicle_type", "avg_arrival_delay"
    )
    return most_delayed(board)


def board_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stops on the dashboard and the time range their data covers."""
    return caption(read_recorded_board(spark, data_dir, "window_start", "window_end"))


def delay_display_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every result message with its formatted arrival delay and vehicle label."""
    frames = read_table(spark, data_dir, "delay_frames")
    return extract_frame_messages(
        frames, ["stop_id", "avg_arrival_delay", "vehicle_type"]
    ).select(
        "frame_id",
        "frame_pos",
        "stop_id",
        "avg_arrival_delay",
        *_display_text_columns(),
    )


def board_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the board's full version history to support point-in-time queries by frame."""
    frames = read_table(spark, data_dir, "delay_frames")
    entries = frames_to_entries(
        frames, ["stop_id", "window_start", "avg_arrival_delay"]
    )
    return store(
        build_version_history(entries),
        resolve_output_folder(spark, output, "board-versions"),
    )
