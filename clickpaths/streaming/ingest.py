"""Streaming ingest: click messages into the hour-partitioned master table.

The query is stateless: every message becomes one row (redeliveries and late
messages included; no watermark, deduplication or dropping). A late click
lands in its own event-time hour and counts the next time a batch job reads
that hour. Messages that cannot be decoded land in the default (null)
partition. The checkpoint makes a restart resume where the last committed
micro-batch ended, with no message lost or written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickpaths.schema import CLICK_FIELDS, MASTER_TABLE, MESSAGE, PARTITION_FIELDS
from clickpaths.sources.maintenance import by_hour
from clickpaths.sources.messages import decode_messages, with_hour_partitions


@dataclass(frozen=True)
class IngestSettings:
    """Where the ingest job reads and writes. All paths take any URI."""

    table_path: str
    checkpoint: str
    servers: str | None = None
    topic: str | None = None
    file_format: str = "parquet"
    trigger: str = "5 seconds"


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The click topic as a stream. With no offset option a new query starts
    at the latest offset; a restarted one resumes from its checkpoint."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .load())


def read_message_files(spark: SparkSession, folder: str, name_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet in the Kafka source's row layout, read as a
    stream from the files of `folder` (those matching `name_glob` if given).
    It replays a topic that was archived to files; new files that appear in
    the folder are picked up by later micro-batches."""
    reader = spark.readStream.schema(MESSAGE)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def master_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages as master-table rows: five text fields and the
    zero-padded hour partition values."""
    return with_hour_partitions(decode_messages(messages, keep=()))


def persist_stream(messages: DataFrame, settings: IngestSettings, once: bool = False) -> StreamingQuery:
    """Starts the ingest query: append master rows to files partitioned by
    year, month, day and hour.

    It runs micro-batches on the processing-time trigger until stopped, or,
    with `once`, processes everything available and stops (backfill, tests). A
    backfill touches many hours at once, so its rows are first dealt to tasks by
    hour: each batch writes one file per hour. `maxFilesPerTrigger` of the source
    bounds a batch, and with it the size of those files."""
    rows = by_hour(master_rows(messages)) if once else master_rows(messages)
    writer = (rows.writeStream
              .format(settings.file_format)
              .outputMode("append")
              .partitionBy(*PARTITION_FIELDS)
              .option("checkpointLocation", settings.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=settings.trigger)
    return writer.start(settings.table_path)


def read_ingested(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """The master table read back from its root: only files the sink has
    committed count, and the partition values come back as integers."""
    return spark.read.schema(MASTER_TABLE).format(settings.file_format).load(settings.table_path).select(
        *CLICK_FIELDS, *PARTITION_FIELDS)


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for a query that reads what is available and stops. If that takes longer
    than `timeout_s`, it is stopped and TimeoutError is raised; a later run with the
    same checkpoint goes on from there."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"messages were left after {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()


def ingest_available(spark: SparkSession, source: DataFrame, settings: IngestSettings,
                     timeout_s: float | None = None) -> None:
    """Runs the ingest query once over all available messages and waits (see `finish`)."""
    finish(persist_stream(source, settings, once=True), timeout_s)
