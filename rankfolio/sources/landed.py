"""Reading landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfolio import schemas


def landed_path(landed_dir: str, name: str) -> str:
    """Path of one landed table file inside the landed folder."""
    return f"{landed_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landed_dir: str, name: str, distinct: bool = False) -> DataFrame:
    """One landed table, read as Parquet with its declared schema.

    ``distinct`` drops exact repeated rows, which vendors deliver now and then;
    every job that says "an exact repeat counts once" reads through it.
    """
    df = spark.read.schema(schemas.LANDED[name]).parquet(landed_path(landed_dir, name))
    return df.distinct() if distinct else df
