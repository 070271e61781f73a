"""Access shared cluster storage through the Hadoop FileSystem API, so any URI scheme works."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from stoplag.session import is_local


class SharedPath:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def place_of(self, path: str) -> str:
        """Strip this path's prefix from a full ``path``. Unrelated paths are returned unchanged."""
        return path.split(self._path.toUri().getPath(), 1)[-1]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths the caller wrote during this run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        staging = self._draft()
        stream = self._fs.create(staging._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)

    def write_once(self, write_fn: Callable[[str], object]) -> None:
        """Create the directory atomically from ``write_fn``'s output, unless it already exists."""
        if not self.exists():
            staging = self._draft()
            write_fn(staging.path)
            staging.move_to(self)

    def _draft(self) -> SharedPath:
        return SharedPath(self.spark, f"{self._path.getParent()}/_{uuid.uuid4().hex}")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names.

    All such paths of one application have a common parent, so they can be expired together.
    """
    app_dir = f"{_get_shared_root(spark)}/stoplag-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stoplag-"))
    return sc.getCheckpointDir()
