"""Versioned Parquet tables with snapshot isolation for concurrent readers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.sources.storage import SharedPath
from stoplag.sources.tables import cached, read_parquet_folders

_DEFAULT_PARTITION = "all"
_LAYERS_PER_COMPACTION = 8


class VersionedTable:
    """A single-writer table whose readers always see a complete version.

    Each change is written to a new directory and then published by a small commit file listing
    that version's directories, so a failed write leaves the table unchanged. If ``divided_by``
    names a non-null integer partition column, only the affected partitions are rewritten.

    The writer deletes directories it created once none of the last ``keep`` versions references
    them. Data from earlier runs is never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        divided_by: str | None = None,
        keep: int = 40,
    ) -> None:
        self.spark = spark
        self.divided_by = divided_by
        self._root = SharedPath(spark, path)
        self._commits = self._root / "commits"
        self._keep = keep
        self._own_commits: dict[int, set[str]] = {}
        self._own_folders: set[str] = set()

    def version(self) -> int | None:
        """Return the latest version number, or None if the table doesn't exist yet."""
        versions = (int(name.removesuffix(".json")) for name in self._commits.names())
        return max(versions, default=None)

    def last_change(self) -> str | None:
        """Return the ``change_id`` of the latest version."""
        return self._commit()["change_id"]

    def create(self, schema: StructType) -> VersionedTable:
        """Create the table as an empty version 0 if it doesn't exist."""
        if self.version() is None:
            self._publish(0, schema, {}, None)
        return self

    def read(
        self, version: int | None = None, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally only the partitions in ``parts``."""
        commit = self._commit(version)
        folders = commit["folders"]
        partitions = (
            folders.keys() if parts is None else folders.keys() & set(map(str, parts))
        )
        paths = [
            f"{self._root.path}/{folders[partition]}"
            for partition in sorted(partitions)
        ]
        return read_parquet_folders(
            self.spark, StructType.fromJson(commit["schema"]), paths
        )

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.divided_by).distinct().collect()]

    def write(
        self, df: DataFrame, change_id: str | None = None, version: int | None = None
    ) -> int:
        """Commit a version that overwrites the table, or only the partitions present in ``df``."""
        latest_version = self.version()
        existing_folders = (
            {} if latest_version is None else self._commit(latest_version)["folders"]
        )
        version = (latest_version or 0) + 1 if version is None else version
        relative_path = f"data/{version}-{uuid.uuid4().hex}"
        target = self._root / relative_path
        if self.divided_by:
            df.withColumn("part", F.col(self.divided_by)).write.parquet(
                target.path, partitionBy="part"
            )
            new_folders = {
                name.removeprefix("part="): f"{relative_path}/{name}"
                for name in target.names()
            }
        else:
            df.write.parquet(target.path)
            new_folders = {_DEFAULT_PARTITION: relative_path}
        self._own_folders.update(new_folders.values())
        self._publish(version, df.schema, existing_folders | new_folders, change_id)
        return version

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> int:
        """Apply ``merge_fn`` to existing rows plus ``changes``; commit and return the version."""
        self.create(changes.schema)
        if not (self.divided_by and self._commit()["folders"]):
            return self.write(merge_fn(self.read().unionByName(changes)), change_id)
        with cached(changes):
            existing_df = self.read(parts=self.parts_of(changes))
            return self.write(merge_fn(existing_df.unionByName(changes)), change_id)

    def republish(self) -> int:
        """Recommit the latest version under the next version number, without copying data."""
        version = self.version() + 1
        commit = self._commit()
        schema = StructType.fromJson(commit["schema"])
        self._publish(version, schema, commit["folders"], commit["change_id"])
        return version

    def _commit(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        return json.loads((self._commits / f"{version}.json").read_text())

    def _publish(
        self,
        version: int,
        schema: StructType,
        folders: dict[str, str],
        change_id: str | None,
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "change_id": change_id,
        }
        (self._commits / f"{version}.json").write_text(json.dumps(commit))
        self._own_commits[version] = set(folders.values())
        if len(self._own_commits) > self._keep:
            self._retire(min(self._own_commits))

    def _retire(self, version: int) -> None:
        unreferenced_folders = self._own_commits.pop(version).difference(
            *self._own_commits.values()
        )
        (self._commits / f"{version}.json").remove()
        for folder in unreferenced_folders & self._own_folders:
            (self._root / folder).remove()
            if (
                self.divided_by
                and not (parent := self._root / folder.rpartition("/")[0]).names()
            ):
                parent.remove()
        self._own_folders -= unreferenced_folders


class LayeredTable(VersionedTable):
    """A merge-on-read table whose merge cost scales with the changes rather than the table size.

    Each merge appends its changes as a new layer, so readers must apply ``merge_fn`` on read.
    Compaction is tiered: every 8th merge compacts the layers of the last 8 merges, every 64th those
    of the last 64, and so on. Each row is therefore rewritten only a few times, and a read scans
    at most a few dozen layers.
    """

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> int:
        """Commit ``changes`` as a new layer, compacting if due, and return the new version."""
        version, compaction_span = self.create(changes.schema).version() + 1, 1
        while version % (compaction_span * _LAYERS_PER_COMPACTION) == 0:
            compaction_span *= _LAYERS_PER_COMPACTION
        layers = self._commit()["folders"]
        retained_layers = {
            layer_version: folder
            for layer_version, folder in layers.items()
            if int(layer_version) <= version - compaction_span
        }
        merged_df = merge_fn(
            self.read(parts=layers.keys() - retained_layers.keys()).unionByName(changes)
        )
        relative_path = f"data/{version}-{uuid.uuid4().hex}"
        merged_df.write.parquet((self._root / relative_path).path)
        self._own_folders.add(relative_path)
        self._publish(
            version,
            merged_df.schema,
            retained_layers | {str(version): relative_path},
            change_id,
        )
        return version
