"""Where a job finds its input tables: one Parquet table per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpaths.config import ensure_utc, read_small_parts


def table_file(name: str) -> str:
    """The file name of table `name`."""
    return f"{name}.parquet"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{table_file(name)}"


def stream_path(root: str, name: str) -> str:
    """A pattern that matches table `name` alone. A stream accepts it whether the
    table is one file or a folder of part files."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` under `root`, read lazily so filters and column
    selections reach the Parquet scan."""
    ensure_utc(spark)
    read_small_parts(spark)
    return spark.read.parquet(table_path(root, name))
