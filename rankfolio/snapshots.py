"""Stored tables as versions: new files first, then one small file that makes them the table.

A table is a folder. ``_snapshots`` holds Parquet files that are never changed
once written. ``_versions`` holds one numbered file for each state of the
table, which names its schema and the snapshot folders that belong to it. A
write puts its rows into a snapshot of their own and adds the next version
file last. Until then readers see the old version, so a write that fails midway leaves the
table whole; and a plan may read the table that its own write replaces.

Snapshots that no longer belong to the table stay for plans still reading
them; ``unused_snapshots`` lists them for a clean-up job.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COLUMN = "_snapshot"


def _columns(schema: StructType) -> list[Column]:
    """The columns of a schema, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in schema.names]


class StoredMeanwhile(RuntimeError):
    """Another job made a new version of a table while this one worked on the version before it."""


def again_if_stored_meanwhile(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job that replaces stored rows start over whenever another one stored the same table first.

    It then builds on what the other job stored, as if it had been started
    after it. Every new start means that another job is done.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        while True:
            try:
                return job(*args, **kwargs)
            except StoredMeanwhile:
                continue
    return run


class Files:
    """The few file operations a stored table needs, on whatever file system holds it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def list(self, pattern: str) -> list:
        """Status of the files and folders that match a pattern; none if its folder is missing."""
        return list(self._fs.globStatus(self._path(pattern)) or [])

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a file that appears with its whole text, or fail if it exists already."""
        draft = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self.exists(path) or not self._fs.rename(draft, self._path(path)):
            self._fs.delete(draft, False)
            if self.exists(path):
                raise StoredMeanwhile(f"another job stored {path} first; run this one again")
            raise OSError(f"{path} can't be written")


@dataclass(frozen=True)
class Version:
    """One state of a table: its schema, its snapshot folders and what it was built from."""

    number: int
    schema: StructType
    folders: tuple[str, ...]
    source: str | None = None
    buckets: tuple[str, int] | None = None


class StoredTable:
    """A table kept as versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.files = Files(spark, self.path)

    def current(self) -> Version | None:
        """The latest version, or None before the first write."""
        numbers = [s.getPath().getName() for s in self.files.list(f"{self.path}/_versions/*")]
        numbers = [int(n) for n in numbers if n.isdigit()]
        if not numbers:
            return None
        stored = json.loads(self.files.read(f"{self.path}/_versions/{max(numbers):010d}"))
        return Version(max(numbers), StructType.fromJson(stored["schema"]), tuple(stored["folders"]), stored["source"],
                       tuple(stored["buckets"]) if stored["buckets"] else None)

    def _publish(self, version: Version) -> None:
        text = json.dumps({"schema": version.schema.jsonValue(), "folders": version.folders, "source": version.source,
                           "buckets": version.buckets})
        self.files.publish(f"{self.path}/_versions/{version.number:010d}", text)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """The current rows, with the types they were written with; or only those of some of its folders."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if version.buckets and folders is None:
            return self._bucketed(version)
        folders = version.folders if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        root = f"{self.path}/_snapshots"
        return (self.spark.read.schema(version.schema).option("basePath", root)
                .parquet(*[f"{root}/{f}" for f in folders]).select(*_columns(version.schema)))

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        """Write rows to a snapshot of their own; returns its folder, or one folder a partition."""
        name = f"{_COLUMN}={uuid.uuid4().hex}"
        root = f"{self.path}/_snapshots/{name}"
        df.write.mode("error").partitionBy(*partition_by).parquet(root)
        if not partition_by:
            return [name]
        found = self.files.list(f"{root}/" + "/".join(["*=*"] * len(partition_by)))
        return [name + s.getPath().toString().split(name, 1)[1] for s in found]

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), source: str | None = None) -> DataFrame:
        """Make ``df`` the whole table. ``source`` may name what it was built from."""
        before = self.current()
        folders = self._write(df, partition_by)
        self._publish(Version(before.number + 1 if before else 1, df.schema, tuple(folders), source))
        return self.read()

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Replace the partitions that ``df`` has rows for; all others keep their files."""
        before = self.current()
        if before is None:
            return self.replace(df, partition_by)
        folders = self._write(df.select(*_columns(before.schema)), partition_by)
        new = {f.split("/", 1)[1] for f in folders}
        kept = [f for f in before.folders if f.split("/", 1)[1] not in new]
        self._publish(replace(before, number=before.number + 1, folders=(*kept, *folders), source=None))
        return self.read()

    def append(self, df: DataFrame) -> int:
        """Add rows to an unpartitioned table; returns how many there were. Without any, the table stays as it is."""
        before = self.current()
        schema = before.schema if before else df.schema
        folders = self._write(df.select(*_columns(schema)), ())
        added = self.spark.read.schema(schema).parquet(f"{self.path}/_snapshots/{folders[0]}").count()
        if added or before is None:
            self._publish(Version(before.number + 1 if before else 1, schema,
                                  (*(before.folders if before else ()), *folders)))
        return added

    def replace_bucketed(self, df: DataFrame, column: str, count: int, source: str | None = None) -> DataFrame:
        """Make ``df`` the whole table, in buckets of ``column``: grouping and joining by it then need no shuffle."""
        before = self.current()
        name = f"{_COLUMN}={uuid.uuid4().hex}"
        root = f"{self.path}/_snapshots/{name}"
        (df.repartition(count, column).write.bucketBy(count, column).sortBy(column).option("path", root)
         .format("parquet").saveAsTable(self._table_name(name)))
        self._publish(Version(before.number + 1 if before else 1, df.schema, (name,), source, (column, count)))
        return self.read()

    @staticmethod
    def _table_name(folder: str) -> str:
        return "stored_" + folder.split("=", 1)[1]

    def _bucketed(self, version: Version) -> DataFrame:
        """The bucketed files under a catalog name, the only way in which Spark takes note of buckets."""
        name = self._table_name(version.folders[0])
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema)
            column, count = version.buckets
            location = f"{self.path}/_snapshots/{version.folders[0]}".replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
                           f"SORTED BY (`{column}`) INTO {count} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)

    def unused_snapshots(self) -> list[str]:
        """Snapshot folders that the current version doesn't read: safe to remove once no running plan does."""
        version = self.current()
        used = {f.split("/", 1)[0] for f in version.folders} if version else set()
        names = (s.getPath().getName() for s in self.files.list(f"{self.path}/_snapshots/*"))
        return sorted(f"{self.path}/_snapshots/{n}" for n in names if n not in used)


def source_state(spark: SparkSession, *paths: str) -> tuple[str, int]:
    """A digest of the names, sizes and times of all files below some paths, and their total size in bytes."""
    found, size = [], 0
    for path in paths:
        files = Files(spark, path)
        todo = files.list(path)
        while todo:
            status = todo.pop()
            if status.isDirectory():
                todo += files.list(f"{status.getPath().toString()}/*")
            else:
                found.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
                size += status.getLen()
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest(), size
