"""Replay archived tables through the streaming jobs to rebuild their output."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplag.functions.common import ColumnOrName, to_column
from stoplag.schemas import TABLES, prune_schema
from stoplag.session import get_parallelism
from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import (
    resolve_output_folder,
    read_table,
    repartition_for_decoding,
    table_path,
)
from stoplag.sources.topics import read_file_stream
from stoplag.streaming.runtime import StreamRun

# Config key for the replay batch size in bytes on disk, and its default per task.
BATCH_BYTES_KEY = "spark.stoplag.replay.batchBytes"
_BYTES_PER_TASK = 32 * 2**20
# Each task may write one file per batch. Above this many batches, rebalance to avoid small files.
_FEW_DELIVERIES = 16
_SOURCE_MANIFEST_FILE = "_source_files.json"


class Delivery(NamedTuple):
    """A staged table partition, visible to the job once moved from ``waiting`` to ``folder``."""

    number: int
    waiting: SharedPath
    folder: SharedPath

    def land(self) -> None:
        """Move the batch to the landing folder, unless a previous run already did."""
        if not self.folder.exists():
            self.waiting.move_to(self.folder)


class ReplaySource(NamedTuple):
    """A ``stream`` and its pending batches (``due``), which are empty for a table read in place."""

    stream: DataFrame
    due: Sequence[Delivery] = ()


class Replay:
    """Streams archived tables, unchanged, to a job whose outputs and state share one folder.

    When restarted with the same ``output``, a replay resumes where it left off, then processes
    any files added to its tables since the previous run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None, job: str
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._root = SharedPath(spark, resolve_output_folder(spark, output, job))
        self._pending, self._landed = self._root / "pending", self._root / "landed"
        self._batch_bytes = int(
            spark.conf.get(BATCH_BYTES_KEY, None)
            or get_parallelism(spark) * _BYTES_PER_TASK
        )
        self.state = self.path("state")
        self.quarantine = self.path("quarantine")

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self._root.path}/{name}"

    def n_batches(self, table: str) -> int:
        """Return the number of batches needed for a table, based on its size on disk."""
        size_bytes = SharedPath(self.spark, table_path(self.data_dir, table)).size()
        return max(1, math.ceil(size_bytes / self._batch_bytes))

    def follow(self, table: str, fields: Sequence[str] = ()) -> DataFrame:
        """Stream a table's files in place, for jobs that do not depend on row order."""
        return self._in_place(table, fields, maxBytesPerTrigger=self._batch_bytes)

    def in_order(
        self,
        table: str,
        order_col: ColumnOrName,
        fields: Sequence[str] = (),
        at_least: int = 1,
    ) -> ReplaySource:
        """Stream a table in consecutive ranges of ``order_col``, so the watermark drops no rows.

        The batch size bounds the state that the job accumulates before its watermark advances.
        A table that fits in one batch is read in place, because a single batch has no late rows.
        """
        num_batches = max(at_least, self.n_batches(table))
        started_in_place = SharedPath(self.spark, self.state).exists()
        if not self._pending.exists() and (num_batches == 1 or started_in_place):
            return ReplaySource(self._in_place(table, fields))
        return self.in_deliveries(
            table, lambda df: assign_range_batches(df, order_col, num_batches), fields
        )

    def in_deliveries(
        self,
        table: str,
        assign_batches: Callable[[DataFrame], DataFrame],
        fields: Sequence[str] = (),
    ) -> ReplaySource:
        """Stream a table in batches, split by the ``delivery`` column that ``assign_batches`` adds.

        Staging is incremental: the required fields are copied once, and only from files that no
        previous run has staged.
        """
        source_df = read_table(self.spark, self.data_dir, table, *fields)
        manifests = [
            self._pending / name / _SOURCE_MANIFEST_FILE
            for name in self._pending.names()
        ]
        staged_files = {
            name for manifest in manifests for name in json.loads(manifest.read_text())
        }
        # Track files by their path relative to the table root, so the data folder can be moved.
        root = SharedPath(self.spark, table_path(self.data_dir, table))
        source_files = {
            root.place_of(path): path for path in map(unquote, source_df.inputFiles())
        }

        def stage_new_files(folder: str) -> None:
            new_df = self.spark.read.schema(source_df.schema).parquet(
                *(source_files[name] for name in new_files)
            )
            batched_df = assign_batches(
                repartition_for_decoding(new_df, self.data_dir, table)
            )
            batched_df.write.parquet(folder, partitionBy="delivery")
            (SharedPath(self.spark, folder) / _SOURCE_MANIFEST_FILE).write_text(
                json.dumps(new_files)
            )

        if new_files := sorted(source_files.keys() - staged_files):
            (self._pending / str(len(manifests))).write_once(stage_new_files)
        self._landed.make_folder()
        return ReplaySource(
            read_file_stream(self.spark, self._landed.path, source_df.schema),
            self._due(),
        )

    @contextmanager
    def running(self, pending_batches: Sequence[Delivery]) -> Iterator[StreamRun]:
        """Keep the queries started in the block running while batches land one at a time."""
        interval = "0 seconds" if pending_batches else None
        with StreamRun(self.spark, self.state, interval, self.quarantine) as run:
            yield run
            for batch in pending_batches:
                batch.land()
                run.catch_up()
            if pending_batches:
                run.stop()

    def append(
        self, source: ReplaySource, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run an append job that applies ``transform`` to the source, and return its output."""
        results_df = transform(source.stream)
        with self.running(source.due) as run:
            run.append("results", results_df, self.path("results"))
        return self.spark.read.schema(results_df.schema).parquet(self.path("results"))

    def _in_place(self, table: str, fields: Sequence[str], **options) -> DataFrame:
        path = table_path(self.data_dir, table)
        schema = prune_schema(TABLES[table], *fields)
        stream_df = read_file_stream(self.spark, path, schema, **options)
        return repartition_for_decoding(stream_df, self.data_dir, table)

    def _due(self) -> list[Delivery]:
        """Return the last landed batch, which may not be fully processed, and all pending ones."""
        landed = sorted(
            tuple(map(int, name.split("_"))) for name in self._landed.names()
        )
        pending = sorted(
            (int(staging_id), int(name.removeprefix("delivery=")))
            for staging_id in self._pending.names()
            for name in (self._pending / staging_id).names()
        )
        return [
            Delivery(
                n,
                self._pending / f"{staging_id}/delivery={n}",
                self._landed / f"{staging_id}_{n}",
            )
            for staging_id, n in landed[-1:] + pending
        ]


def assign_range_batches(
    df: DataFrame, order_col: ColumnOrName, num_batches: int
) -> DataFrame:
    """Add a ``delivery`` column that buckets rows by approximate quantiles of ``order_col``.

    Produces at most ``num_batches`` batches. Equal values share a batch, and nulls come first.
    """
    if num_batches == 1:
        return df.withColumn("delivery", F.lit(0))
    keyed_df = df.withColumn(
        "position", F.coalesce(to_column(order_col).cast("double"), F.lit(-math.inf))
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = set(
        keyed_df.approxQuantile("position", probabilities, 0.05 / num_batches)
    ) - {-math.inf}
    splits = [-math.inf, *sorted(quantiles or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="position", outputCol="range"
    ).transform(keyed_df)
    batched_df = bucketed_df.select(
        *df.columns, F.col("range").cast("int").alias("delivery")
    )
    return (
        batched_df.hint("rebalance", "delivery")
        if num_batches > _FEW_DELIVERIES
        else batched_df
    )
