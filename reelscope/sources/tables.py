"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.session import new_run_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; columns are pruned by the later plan."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    What follows starts from the files, so a table used several times is computed
    once, and a lost executor costs later stages only their own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
