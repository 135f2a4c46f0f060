"""Live figures per hour and help page, so that a broken page is noticed at once.

The stream keeps the clicks and resolving clicks of each customer on each page in each
hour of click time. From these, the exact number of customers follows by counting rows,
and no page or hour is ever handled in one piece. There is no watermark: a late click
corrects its hour however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpaths.sources.messages import HOUR_MS
from clickpaths.streaming.open_cases import STATE_STORE

FIGURES = "hour_start bigint, page int, userid int, clicks bigint, resolved bigint, batch bigint"


def customer_hours(clicks: DataFrame) -> DataFrame:
    """Clicks and resolving clicks per hour, page and customer."""
    hour = F.col("epochtime") - F.pmod(F.col("epochtime"), F.lit(HOUR_MS))
    return clicks.groupBy(hour.alias("hour_start"), F.col("pageid_target").alias("page"), "userid").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("case_status").alias("resolved"))


def follow_page_activity(clicks: DataFrame, path: str, checkpoint: str, trigger: str = "5 seconds", once: bool = False) -> StreamingQuery:
    """Starts the query that keeps the figures at `path` up to date from a stream of
    usable clicks. It runs until stopped, or with `once` until all available clicks are
    read.

    Each batch adds a folder with the rows it changed. A batch that is repeated after a
    restart writes the same folder again, so nothing is lost or counted twice."""
    clicks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    writer = customer_hours(clicks).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)).start()


def read_page_activity(spark: SparkSession, path: str) -> DataFrame:
    """The figures as they stand: clicks, customers, resolved cases and their share for
    each hour (its start in epoch milliseconds) and page."""
    newest = spark.read.schema(FIGURES).parquet(path).groupBy("hour_start", "page", "userid").agg(
        F.max_by(F.struct("clicks", "resolved"), "batch").alias("last"))
    return newest.groupBy("hour_start", "page").agg(
        F.sum("last.clicks").alias("clicks"), F.count("*").alias("customers"), F.sum("last.resolved").alias("resolved"),
    ).withColumn("resolution_rate", F.col("resolved") / F.col("clicks"))
