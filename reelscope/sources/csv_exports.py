"""Read daily sheet exports delivered as CSV files.

Files hold one header row and 25 positional text columns; captions may hold
quotes, commas and line breaks.  Multi-line CSV files are not split across
tasks, so a file's records keep their order inside one partition and the
record number within the file is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.schemas import DAILY_CELLS

DAILY_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in DAILY_CELLS])


def read_daily_exports(spark: SparkSession, path: str) -> DataFrame:
    """delivery (file name), row_no (sheet row; the header is row 1) and the 25 cells."""
    raw = (
        spark.read.schema(DAILY_TEXT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .withColumn("delivery", F.col("_metadata.file_name"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    first = F.min("_seq").over(Window.partitionBy("delivery"))
    # The CSV parser reads an empty field as NULL; in a sheet export every row
    # has all 25 cells, so NULL means an empty cell and is read back as text.
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in DAILY_CELLS]
    return raw.withColumn("row_no", F.col("_seq") - first + 2).select("delivery", "row_no", *cells)
