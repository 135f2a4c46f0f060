"""File exports: click CSV files and the one-number CSV of the count job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpaths.functions.columns import flag_text
from clickpaths.schema import CLICK_FIELDS, TYPED_CLICK


def write_clicks_csv(clicks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes typed clicks as five-column CSV files with a header line.

    Integers are plain decimal, the flag is True or False, and a null field is
    an empty field."""
    out = clicks.select(
        *[F.col(c).cast("string").alias(c) for c in CLICK_FIELDS[:-1]],
        flag_text("case_status").alias("case_status"),
    )
    out.write.mode(mode).option("header", "true").option("emptyValue", "").csv(path)


class ClickCsvExport:
    """Exports batches of clicks into one folder: the first batch replaces
    whatever the folder held, later batches are appended."""

    def __init__(self, path: str):
        self.path = path
        self.batches = 0

    def flush(self, clicks: DataFrame) -> None:
        write_clicks_csv(clicks, self.path, "overwrite" if self.batches == 0 else "append")
        self.batches += 1


def read_clicks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Click CSV files read back with their header, typed."""
    return spark.read.schema(TYPED_CLICK).option("header", "true").csv(path)


def count_folder(results_root: str, prefix: str, started_at: dt.datetime) -> str:
    """`<results_root>/results-<prefix>-<yyyyMMddTHHmmss>` for a job started at
    `started_at`."""
    return f"{results_root.rstrip('/')}/results-{prefix}-{started_at:%Y%m%dT%H%M%S}"


def write_count_csv(count: DataFrame, folder: str) -> None:
    """Writes a one-number frame as a header-less CSV line."""
    count.coalesce(1).write.mode("error").option("header", "false").csv(folder)


def read_count_csv(spark: SparkSession, folder: str, name: str = "distinct_paths") -> DataFrame:
    return spark.read.schema(T.StructType([T.StructField(name, T.LongType())])).csv(folder)
