"""Publishing clicks as keyed wire messages, once or continuously.

Typed clicks are encoded back into the JSON wire format (every value a string,
the flag "True" or "False") and keyed by user id, so all of a user's messages
go to one topic partition and keep their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpaths.functions.columns import encode_click_json
from clickpaths.sources.clicks import typed_clicks
from clickpaths.sources.messages import decode_json_lines

TOPIC_PARTITIONS = 12


@dataclass(frozen=True)
class PublishSettings:
    """Where a continuous publisher writes: a Kafka topic, or with `archive` a folder
    of message files in the same layout. The checkpoint remembers what is published."""

    topic: str
    checkpoint: str
    servers: str | None = None
    archive: str | None = None
    partitions: int = TOPIC_PARTITIONS
    trigger: str = "5 seconds"


def encode_clicks(typed: DataFrame) -> DataFrame:
    """(key, value) text messages for typed clicks that have a user."""
    return typed.where(F.col("userid").isNotNull()).select(
        F.col("userid").cast("string").alias("key"),
        encode_click_json(F.col("epochtime"), F.col("userid"), F.col("pageid_origin"),
                          F.col("pageid_target"), F.col("case_status")).alias("value"),
    )


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publishes (key, value) messages to a Kafka topic as UTF-8 bytes; the
    producer's partitioner sends each key to one partition."""
    (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def topic_rows(messages: DataFrame, topic: str, partitions: int) -> DataFrame:
    """(key, value) messages in the Kafka source's row layout. The partition follows
    from the key, so all messages of one key share it."""
    key = F.col("key").cast("binary")
    return messages.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"))


def write_message_files(messages: DataFrame, path: str, topic: str, partitions: int = TOPIC_PARTITIONS) -> None:
    """Archives (key, value) messages as Parquet in the Kafka source's row
    layout (key, value, topic, partition). Messages of one key share a
    partition number; `read_message_files` replays the archive as a stream."""
    topic_rows(messages, topic, partitions).write.mode("error").partitionBy("partition").parquet(path)


def read_click_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the `clickstreams-*` files of a folder as a stream; files that
    appear later are read by later batches."""
    reader = spark.readStream.option("pathGlobFilter", "clickstreams-*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).withColumnRenamed("value", "line")


def publish_lines(lines: DataFrame, settings: PublishSettings, once: bool = False) -> StreamingQuery:
    """Starts the query that publishes a stream of click lines, one message for each
    line that is one JSON object with an integer userid.

    It runs until stopped, or with `once` until all available lines are published. A
    restart goes on after the last finished batch and loses no line. Kafka may get the
    messages of an interrupted batch twice; an archive read from its root does not."""
    messages = encode_clicks(typed_clicks(decode_json_lines(lines)))
    if settings.archive:
        writer = (topic_rows(messages, settings.topic, settings.partitions).writeStream.format("parquet")
                  .partitionBy("partition").option("path", settings.archive))
    else:
        writer = (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary")).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", settings.servers).option("topic", settings.topic))
    writer = writer.outputMode("append").option("checkpointLocation", settings.checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=settings.trigger)).start()


def read_message_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive written by `write_message_files`, with key and value as text."""
    return spark.read.parquet(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition")
