"""Intermediate tables of one job, kept in the shared checkpoint folder and removed when no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rankfolio.session import checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_opened: ContextVar = ContextVar("opened", default=None)


@contextmanager
def released_after() -> Iterator[None]:
    """Removes, at the end, every scratch table that jobs write inside.

    For a caller that has stored what it wants of their results by then.
    """
    inside: list[Scratch] = []
    before = _opened.set(inside)
    try:
        yield
    finally:
        _opened.reset(before)
        for scratch in inside:
            scratch.close()


class Scratch:
    """Writes intermediate results once as Parquet, so later steps read them instead of repeating work.

    Tables live in a folder of their own under the session's checkpoint
    folder, which every executor reaches; a lost executor costs only the
    tasks it was running. Shuffle files of a finished write are released at
    once. ``drop`` removes a table this object wrote; ``close`` removes all
    of them, once no returned DataFrame reads them any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}
        if (inside := _opened.get()) is not None:
            inside.append(self)

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Run ``df`` once, store it and return the stored table."""
        path = f"{self.root}/{len(self._written)}-{label.replace(' ', '-')}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.mode("error").parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self._written[label] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *labels: str) -> None:
        """Remove tables written by this object."""
        jvm = self.spark.sparkContext._jvm
        for label in labels:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(label))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def close(self) -> None:
        """Remove every table still stored."""
        self.drop(*list(self._written))
