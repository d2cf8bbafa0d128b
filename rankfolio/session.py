"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.rankfolio.warehouse"


def build_session(master: str | None = None, app_name: str = "rankfolio", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time (landed timestamps carry no zone and mean UTC), ANSI
    arithmetic, adaptive execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts: ``spark.checkpoint.dir`` as the cluster names it.

    The application's checkpoint folder (which Spark derives from that
    setting, or which the application set) comes first.

    When the session names none, a ``_checkpoints`` folder under the table
    warehouse (``spark.rankfolio.warehouse`` or ``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used and registered with the session,
    never a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        path = root.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_tag(landed_dir: str) -> str:
    """A short folder name for one landed dataset, stable across runs."""
    norm = os.path.normpath(landed_dir)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def warehouse_dir(spark: SparkSession, landed_dir: str) -> str:
    """Where the stored tables built from ``landed_dir`` live.

    ``spark.rankfolio.warehouse`` wins when set; otherwise a folder under
    ``spark.sql.warehouse.dir``. Each landed dataset gets its own sub-folder so
    tables built from different inputs never mix.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rankfolio"
    return f"{root.rstrip('/')}/{dataset_tag(landed_dir)}"
