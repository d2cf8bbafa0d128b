"""A number for every row of a table, the same at every read, for tables whose ids may be missing or repeat."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.scratch import Scratch

_PLACE_BITS = 40


def numbered(docs: DataFrame, column: str) -> DataFrame:
    """The rows with a number in ``column``: the file's place among the table's files, then the row's in its file.

    Rows that don't come straight from Parquet files are stored first.
    """
    spark = docs.sparkSession
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return Scratch(spark).write(docs.withColumn(column, F.monotonically_increasing_id()), "numbered")
    files = sorted(r.file for r in placed.select("file").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(files)), "number long, file string")
    return (placed.join(F.broadcast(numbers), "file")
            .withColumn(column, F.shiftleft("number", _PLACE_BITS) + F.col("place")).select(*docs.columns, column))
