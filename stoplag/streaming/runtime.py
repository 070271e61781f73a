"""Start, monitor and stop the streaming queries of a job."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stoplag.session import stream_settings
from stoplag.sources.tables import append_to_quarantine
from stoplag.sources.topics import read_file_stream
from stoplag.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_WATCH_SECONDS = 10


class StreamRun:
    """One run of a job, whose queries resume from their checkpoints in the ``state`` folder.

    With a trigger ``interval`` such as ``"15 seconds"`` the queries keep running. Without one they
    process all available data and stop. Exiting the ``with`` block awaits their termination; if one
    fails, the others are stopped and its error is raised.

    ``counts`` holds the run's totals of excluded rows: ``rejected`` input, and ``late_drops``,
    which Spark counts after pre-aggregating late rows by key and window. Rejected input is written
    to the ``quarantine`` folder, by default ``rejected`` in the state folder, and other categories
    of rows to sibling folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        interval: str | None = None,
        quarantine: str | None = None,
    ) -> None:
        self.spark = spark
        self.counts: Counter[str] = Counter()
        self._state = state
        self._interval = interval
        self._quarantine = quarantine or f"{state}/rejected"
        self._queries: dict[str, StreamingQuery] = {}
        self._reported: dict[str, int] = {}
        self._on_exit = ExitStack()

    def __enter__(self) -> StreamRun:
        self._on_exit.enter_context(stream_settings(self.spark))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        with self._on_exit:
            self._on_exit.callback(self.stop)
            if error is None:
                self._wait()

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query. Its ``name`` identifies its checkpoint across runs."""
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self._state}/{name}"
        )
        self._queries[name] = checkpointed_writer.trigger(**trigger).start()

    def append(self, name: str, df: DataFrame, path: str) -> None:
        """Append each row exactly once to a Parquet folder."""
        self.start(name, df.writeStream.format("parquet").option("path", path))

    def share(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an expensive stream in the state folder, for reuse by downstream queries."""
        folder = f"{self._state}/{name}-rows"
        self.append(name, df, folder)
        self.next_stage()
        return read_file_stream(self.spark, folder, df.schema)

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Count rejected input and append it to the quarantine folder."""
        observed_df = rejected_df.observe("quarantine", F.count("*").alias("rejected"))
        self.append("quarantine", observed_df, self._quarantine)

    def set_aside_table(self, category: str, rejected_df: DataFrame) -> None:
        """Append a static DataFrame to ``<quarantine>-<category>``, counted under ``category``."""
        self.counts[category] += append_to_quarantine(
            rejected_df, f"{self._quarantine.rstrip('/')}-{category}"
        )

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and an id that is stable across retries."""

        def process_with_id(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(batch_df, f"{query_id}/{batch_id}")

        self.start(name, df.writeStream.foreachBatch(process_with_id))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        table: VersionedTable,
        combine: Callable[[DataFrame], DataFrame],
        then: Callable[[], None] | None = None,
    ) -> None:
        """Merge each micro-batch into a table exactly once, and call ``then`` after each.

        ``combine`` reduces rows to one per key and must accept its own output. Spark retries the
        last batch if it failed before committing it; the table's change id detects the duplicate.
        """

        def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
            if table.last_change() == change_id:
                # Upstream stateful operators only update their state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            elif not batch_df.isEmpty():
                table.merge(batch_df, combine, change_id)
            if then:
                then()

        table.create(df.schema)
        self.for_each_batch(name, df, upsert_batch)

    def next_stage(self) -> None:
        """Call between dependent queries to run them sequentially if no trigger interval is set."""
        if not self._interval:
            self._wait()

    def catch_up(self) -> None:
        """Block until the running queries have processed all available data."""
        for name, query in self._queries.items():
            query.processAllAvailable()
            self._report(name, query)

    def stop(self) -> None:
        """Stop all queries. A later run resumes from their checkpoints."""
        for query in self._queries.values():
            query.stop()

    def _wait(self) -> None:
        while True:
            active_queries = [
                query for query in self._queries.values() if query.isActive
            ]
            for name, query in self._queries.items():
                self._report(name, query)
                if error := query.exception():
                    raise error
            if not active_queries:
                return
            active_queries[0].awaitTermination(_WATCH_SECONDS)

    def _report(self, name: str, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                "addBatch" not in progress.durationMs
                or progress.batchId <= self._reported.get(name, -1)
            ):
                continue
            self._reported[name] = progress.batchId
            excluded_counts = Counter(
                late_drops=sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
            )
            for metrics in progress.observedMetrics.values():
                excluded_counts.update(metrics.asDict())
            self.counts.update(excluded_counts)
            log.log(
                logging.WARNING if excluded_counts.total() else logging.INFO,
                "%s batch %d: %d rows in %d ms, set aside %s",
                name,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                dict(+excluded_counts) or "none",
            )


def run_append_job(
    df: DataFrame, sink: str, *, state: str, interval: str | None = None
) -> Counter[str]:
    """Run a job that appends a stream to a Parquet folder, and return its excluded row counts."""
    with StreamRun(df.sparkSession, state, interval) as run:
        run.append("results", df, sink)
    return run.counts
