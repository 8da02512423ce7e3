"""Utilities for directories and small metadata files on any file system Spark can write to.

A run deletes only the data it wrote. Existing output that it replaces is archived, never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import changed_settings, new_scratch_path, generate_unique_name

# Readers skip directories whose names start with an underscore.
REPLACED_MARKER = "_replaced"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class HadoopDirectory:
    """A directory accessed through the Hadoop ``FileSystem`` resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._claimed: set[str] = set()

    @property
    def is_posix(self) -> bool:
        """Whether the directory is on a mounted file system, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    @property
    def depth(self) -> int:
        """The number of components in the directory's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return [name for name in entry_names if not name.startswith((".", "_"))]

    def read(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Both names may include subdirectories."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def set_aside(self, name: str) -> None:
        """Archive the entry under ``_replaced``, if it exists."""
        if self.has(name):
            self.move(name, f"{REPLACED_MARKER}/{generate_unique_name()}/{name}")

    def claim(self, name: str) -> str:
        """Reserve a subdirectory for writing and return its path, archiving any existing entry."""
        self.set_aside(name)
        self._claimed.add(name)
        return f"{self.path}/{name}"

    def release(self, keep: Iterable[str] = ()) -> None:
        """Delete the subdirectories claimed by this instance, except ``keep``. Other entries are untouched."""
        for name in self._claimed.difference(keep):
            self._files.delete(self._child(name), True)
            self._claimed.remove(name)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")


class Workspace:
    """Manages intermediate tables in the shared scratch directory.

    Materializing a result truncates its lineage, lets it survive executor loss and gives the planner
    accurate size statistics. When used as a context manager, it deletes all its tables on exit.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._folder = HadoopDirectory(spark, new_scratch_path(spark, name))
        self._saved: dict[str, DataFrame] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.free(*self._saved.values())

    def save(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to Parquet and read it back, deleting the saved table ``replacing``.

        The shuffle files used to compute ``df`` are also cleaned up, as they are no longer needed.
        """
        spark = df.sparkSession
        name = generate_unique_name()
        path = self._folder.claim(name)
        with changed_settings(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
            df.write.parquet(path, compression="zstd")
        self._saved[name] = spark.read.schema(df.schema).parquet(path)
        self.free(replacing)
        return self._saved[name]

    def finish(self, df: DataFrame) -> DataFrame:
        """Save the final result and delete all intermediate tables."""
        intermediate_tables = list(self._saved.values())
        result = self.save(df)
        self.free(*intermediate_tables)
        return result

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the given tables from this workspace. They must not be read afterwards."""
        self._saved = {
            name: saved_df
            for name, saved_df in self._saved.items()
            if not any(saved_df is table for table in tables)
        }
        self._folder.release(keep=self._saved)
