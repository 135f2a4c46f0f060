"""Keeping stored tables in shape: few files per hour, gaps filled from click files,
and rankings that are redone where late clicks arrived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.config import shuffle_small_parts
from clickpaths.schema import CLICK_FIELDS, MASTER_TABLE, PARTITION_FIELDS
from clickpaths.sources.messages import with_hour_partitions

HOUR_RANKINGS = "year int, month int, day int, hour int, value array<int>, count bigint"


def without_redeliveries(table: DataFrame) -> DataFrame:
    """Equal rows of the master table once. Rows without any click field come from
    different messages that could not be decoded, and all stay.

    Tasks drop their own repeats before anything is shuffled."""
    undecoded = reduce(lambda a, b: a & b, (F.col(name).isNull() for name in CLICK_FIELDS))
    own = F.when(undecoded, F.monotonically_increasing_id())
    columns = [*CLICK_FIELDS, *PARTITION_FIELDS]
    return table.select(*columns, own.alias("own")).dropDuplicates().select(*columns)


def by_hour(table: DataFrame) -> DataFrame:
    """The rows dealt to tasks by hour, so that few files are written for each. In a batch
    job, Spark splits the hours that turn out larger than its advisory partition size
    (`spark.sql.adaptive.advisoryPartitionSizeInBytes`), so files follow the data's size."""
    return table.hint("rebalance", *(F.col(name) for name in PARTITION_FIELDS))


def write_hours(table: DataFrame, path: str, mode: str = "error") -> None:
    """Writes rows of the master table to the folders that the ingest stream uses."""
    shuffle_small_parts(table.sparkSession)
    width = {"year": 4, "month": 2, "day": 2, "hour": 2}
    folders = {name: F.lpad(F.col(name).cast("int").cast("string"), digits, "0") for name, digits in width.items()}
    by_hour(table.select(*CLICK_FIELDS, *PARTITION_FIELDS)).withColumns(folders).write.mode(mode).partitionBy(*PARTITION_FIELDS).parquet(path)


def compact_table(table: DataFrame, path: str) -> None:
    """Writes the master table anew at `path`, partitioned by hour, without redeliveries
    and with few files per hour. Fails if `path` exists; the source is only read."""
    write_hours(without_redeliveries(table), path)


def missing_clicks(table: DataFrame, clicks: DataFrame) -> DataFrame:
    """The decoded clicks whose five texts no row of the master table has, each once,
    with the partition values of their time. Rows without any text are left out.

    Both sides are grouped together, so clicks that are stored very often are one row
    per task before anything is shuffled."""
    known = table.select(*CLICK_FIELDS, F.lit(True).alias("stored")).unionByName(clicks.select(*CLICK_FIELDS, F.lit(False).alias("stored")))
    found = known.groupBy(*CLICK_FIELDS).agg(F.bool_or("stored").alias("stored"))
    any_text = F.coalesce(*CLICK_FIELDS).isNotNull()
    return with_hour_partitions(found.where(~F.col("stored") & any_text).drop("stored"))


def backfill_table(spark: SparkSession, path: str, clicks: DataFrame) -> None:
    """Adds the clicks that the stored master table at `path` does not hold yet. Files
    that are there stay as they are, and a second run adds nothing."""
    write_hours(missing_clicks(read_stored(spark, path), clicks), path, "append")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A master table stored by hour, read from its root."""
    return spark.read.schema(MASTER_TABLE).parquet(path).select(*CLICK_FIELDS, *PARTITION_FIELDS)


def select_hours(table: DataFrame, hours: DataFrame) -> DataFrame:
    """The rows of the hours that start at the times in `hours` (hour_start). There is
    one row per hour of the calendar, so the list is broadcast and prunes partitions."""
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    wanted = hours.select(*(part("hour_start").alias(name) for name, part in parts.items())).distinct()
    return table.join(F.broadcast(wanted), PARTITION_FIELDS, "left_semi")


def replace_hour_rankings(rankings: DataFrame, hours: DataFrame, path: str) -> None:
    """Replaces the stored rankings of the hours in `hours` (year, month, day, hour) by
    those in `rankings` and leaves the files of all other hours as they are.

    An hour that no longer ranks anything gets a row without a path, so that its old
    ranking goes too."""
    none = hours.select(*PARTITION_FIELDS).distinct().withColumns(
        {"value": F.lit(None).cast("array<int>"), "count": F.lit(0).cast("bigint")})
    (rankings.select(*none.columns).unionByName(none).repartition(*PARTITION_FIELDS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_FIELDS).parquet(path))


def read_hour_rankings(spark: SparkSession, path: str) -> DataFrame:
    """All stored hour rankings, as (year, month, day, hour, value, count)."""
    return spark.read.schema(HOUR_RANKINGS).parquet(path).where("value is not null").select(*PARTITION_FIELDS, "value", "count")
