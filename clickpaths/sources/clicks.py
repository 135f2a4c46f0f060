"""Reading the master click table and typing its text fields.

The master table is the hour-partitioned table the ingest job appends to. Its
five click fields stay text at rest; `typed_clicks` reads them as numbers and a
flag, and `usable_clicks` keeps the rows a path operator can place in a user's
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.functions.columns import is_integer_text, text_to_flag, text_to_int
from clickpaths.schema import PARTITION_FIELDS


def read_master_table(spark: SparkSession, path: str) -> DataFrame:
    """The master table read from its root.

    Reading the root (not a subfolder) lets Spark use the streaming sink's
    commit log, so files of an unfinished micro-batch are never counted, and
    turns filters on year, month, day and hour into partition pruning.
    """
    return spark.read.parquet(path)


def partition_filter(year: int | None = None, month: int | None = None,
                     day: int | None = None, hour: int | None = None) -> Column:
    """A condition on the partition values; omitted parts are not constrained."""
    cond = F.lit(True)
    for name, value in zip(PARTITION_FIELDS, (year, month, day, hour)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def partition_values(partition_dir: str) -> dict[str, int]:
    """The partition values named by a folder such as
    "year=2025/month=06/day=04" (zero-padded parts are read as integers).
    Only year, month, day and hour are recognised."""
    values = {}
    for part in partition_dir.strip("/").split("/"):
        name, sep, value = part.partition("=")
        if not sep or name not in PARTITION_FIELDS:
            raise ValueError(f"not a partition folder: {partition_dir!r}")
        values[name] = int(value)
    return values


def scan_clicks(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                day: int | None = None, hour: int | None = None) -> DataFrame:
    """The rows of one time prefix of the master table (a month, day or hour),
    exactly as stored. Rows of the null partition never match."""
    return select_partition(read_master_table(spark, root), year, month, day, hour)


def select_partition(table: DataFrame, year: int | None = None, month: int | None = None,
                     day: int | None = None, hour: int | None = None) -> DataFrame:
    return table.where(partition_filter(year, month, day, hour))


def typed_clicks(table: DataFrame) -> DataFrame:
    """Types the five text fields; other columns are carried along unchanged.

    Integers are read after trimming white space, with leading zeros and one
    leading sign allowed; anything else, or a value out of range, becomes null. The
    flag is true for t, true, y, yes and 1, false for f, false, n, no and 0 (any
    case, trimmed), and null otherwise.
    """
    return table.withColumns(
        {
            "epochtime": text_to_int("epochtime", "bigint"),
            "userid": text_to_int("userid", "int"),
            "pageid_origin": text_to_int("pageid_origin", "int"),
            "pageid_target": text_to_int("pageid_target", "int"),
            "case_status": text_to_flag("case_status"),
        }
    )


def usable_clicks(typed: DataFrame) -> DataFrame:
    """Typed clicks that can be placed in a path: user, time and target are
    known. A missing flag means the page did not solve the case."""
    return (
        typed.where(F.col("userid").isNotNull() & F.col("epochtime").isNotNull()
                    & F.col("pageid_target").isNotNull())
        .withColumn("case_status", F.coalesce(F.col("case_status"), F.lit(False)))
    )


def unusable_clicks(table: DataFrame) -> DataFrame:
    """Rows that path operators skip, with the fields that fail.

    bad_time, bad_user and bad_page say which of epochtime, userid and
    pageid_target is not an integer (null, empty, non-numeric or out of range).
    The stored columns are returned untouched, for quarantine and review.
    """
    flagged = table.withColumns(
        {
            "bad_time": ~is_integer_text("epochtime", "bigint"),
            "bad_user": ~is_integer_text("userid", "int"),
            "bad_page": ~is_integer_text("pageid_target", "int"),
        }
    )
    return flagged.where(F.col("bad_time") | F.col("bad_user") | F.col("bad_page"))
