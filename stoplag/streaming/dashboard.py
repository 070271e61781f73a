"""Dashboard consumer that upserts results into the stop board and refreshes its derived views."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.display import (
    DEFAULT_MAX_INTENSITY,
    validate_max_intensity,
    heat_weight,
)
from stoplag.plans.board import (
    caption,
    frames_to_entries,
    latest_frame_wins,
    latest_window_wins,
    most_delayed,
    newest_result_wins,
    topic_records_to_entries,
)
from stoplag.plans.heat import build_weighted_points, with_coordinates
from stoplag.plans.heat_images import refresh_board_tiles
from stoplag.sources.result_messages import find_skipped_frames
from stoplag.sources.update_records import get_rejected_records
from stoplag.sources.versioned import VersionedTable
from stoplag.streaming.replay import Replay
from stoplag.streaming.runtime import StreamRun

MERGE_STRATEGIES = {
    "latest-frame": latest_frame_wins,
    "latest-window": latest_window_wins,
}


class Dashboard:
    """A board table with three materialized views: ``heat_points``, ``top_stops`` and ``summary``.

    Each view is written under the version of the board it was computed from. The summary is written
    last, so its latest version exists for all views and is the one served to readers. Before the
    first summary is written, readers get the views of an empty board. If an ``images`` directory is
    given, the heat map tiles are also maintained there.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_intensity: int = DEFAULT_MAX_INTENSITY,
        images: str | None = None,
    ) -> None:
        self._max_intensity = validate_max_intensity(max_intensity)
        self._images = VersionedTable(spark, images) if images else None
        self._views = {
            "heat_points": lambda board: build_weighted_points(
                with_coordinates(board), max_intensity
            ),
            "top_stops": most_delayed,
            "summary": caption,
        }
        self._tables = {
            name: VersionedTable(spark, f"{folder}/{name}")
            for name in ("board", *self._views)
        }

    def follow(self, run: StreamRun, source: DataFrame) -> None:
        """Start upserting into the board, refreshing the views at startup and after each batch."""
        board = self._tables["board"]
        entries, merge_fn = _get_entries_and_merge_strategy(source)
        if board.create(entries.schema).version() or self._images:
            self.refresh()
        run.upsert("board", entries, board, merge_fn, then=self.refresh)

    def refresh(self) -> None:
        """Refresh the views to the latest board version, skipping those already up to date.

        If that version was materialized with a different ``max_intensity``, the board is
        republished as a new version.
        """
        board = self._tables["board"]
        heat_points = self._tables["heat_points"]
        version = board.version()
        intensity_tag = str(self._max_intensity)
        if (
            heat_points.version() == version
            and heat_points.last_change() != intensity_tag
        ):
            version = board.republish()
        for name, build_view in self._views.items():
            if self._tables[name].version() != version:
                self._tables[name].write(
                    build_view(board.read(version)), intensity_tag, version
                )
        if self._images:
            refresh_board_tiles(board, self._images, self._max_intensity)

    def read(self) -> dict[str, DataFrame]:
        """Read the ``board`` and its views at a single consistent version."""
        version = self._tables["summary"].version()
        if version is None:
            board = self._tables["board"].read(version=0)
            return {"board": board} | {
                name: build_view(board) for name, build_view in self._views.items()
            }
        return {name: table.read(version) for name, table in self._tables.items()}


def run_board(
    source: DataFrame,
    board: str,
    *,
    state: str,
    precedence: str = "latest-frame",
    quarantine: str | None = None,
    interval: str | None = None,
) -> Counter[str]:
    """Upsert one row per stop into the ``board`` table and return the quarantine counts.

    ``source`` is a stream of either frames or result topic records. For frames, ``precedence``
    selects the merge strategy. For topic records, the latest window is kept.
    """
    with StreamRun(source.sparkSession, state, interval, quarantine) as run:
        entries, merge_fn = _get_entries_and_merge_strategy(source, precedence)
        run.upsert("board", entries, VersionedTable(run.spark, board), merge_fn)
        run.set_aside(_get_rejected_rows(source))
    return run.counts


def run_dashboard(
    source: DataFrame,
    folder: str,
    *,
    state: str,
    max_intensity: int = DEFAULT_MAX_INTENSITY,
    images: str | None = None,
    quarantine: str | None = None,
    interval: str | None = None,
) -> Counter[str]:
    """Like :func:`run_board`, but maintain a full :class:`Dashboard` in ``folder``."""
    with StreamRun(source.sparkSession, state, interval, quarantine) as run:
        Dashboard(run.spark, folder, max_intensity, images).follow(run, source)
        run.set_aside(_get_rejected_rows(source))
    return run.counts


def _get_entries_and_merge_strategy(
    source: DataFrame, precedence: str = "latest-frame"
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    if _is_frame_source(source):
        return frames_to_entries(source), MERGE_STRATEGIES[precedence]
    return topic_records_to_entries(source), newest_result_wins


def _get_rejected_rows(source: DataFrame) -> DataFrame:
    return (
        find_skipped_frames(source)
        if _is_frame_source(source)
        else get_rejected_records(source)
    )


def _is_frame_source(source: DataFrame) -> bool:
    return "frame_id" in source.columns


def _replay_frames(replay: Replay, job: Callable, **options: str) -> str:
    frames = replay.follow("delay_frames")
    output_dir = replay.path("current")
    job(frames, output_dir, state=replay.state, quarantine=replay.quarantine, **options)
    return output_dir


def stop_board_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded frames into a board table that keeps each stop's latest frame."""
    replay = Replay(spark, data_dir, output, "board")
    return VersionedTable(spark, _replay_frames(replay, run_board)).read()


def latest_window_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded frames into a board table that keeps each stop's latest window."""
    replay = Replay(spark, data_dir, output, "board")
    board_path = _replay_frames(replay, run_board, precedence="latest-window")
    return VersionedTable(spark, board_path).read()


def dashboard_refresh_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded frames into a dashboard, and return its final state, one row per stop."""
    replay = Replay(spark, data_dir, output, "dashboard")
    views = Dashboard(spark, _replay_frames(replay, run_dashboard)).read()
    return (
        views["board"]
        .join(views["heat_points"].select("stop_id", "lat", "lon"), "stop_id", "left")
        .join(views["top_stops"].select("stop_id", "top_rank"), "stop_id", "left")
        .select(
            "stop_id",
            "stop_name",
            "lat",
            "lon",
            heat_weight("avg_arrival_delay").alias("weight"),
            "top_rank",
            views["summary"].select("n_stops").scalar().alias("n_stops"),
        )
    )


def live_heat_map_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_intensity: int = 100,
) -> DataFrame:
    """Replay the recorded frames into live heat map tiles, then re-render at ``max_intensity``."""
    replay = Replay(spark, data_dir, output, "heat-map")
    images_dir = replay.path("images")
    dashboard_dir = _replay_frames(replay, run_dashboard, images=images_dir)
    Dashboard(spark, dashboard_dir, max_intensity, images_dir).refresh()
    tiles = VersionedTable(spark, images_dir).read().filter(F.col("n_points") > 0)
    metric_cols = ("n_points", "n_saturated", "newest_frame")
    return tiles.select(
        "zoom", "tile_x", "tile_y", *metric_cols, F.col("png").alias("image")
    )
