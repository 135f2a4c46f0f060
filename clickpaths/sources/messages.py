"""Click messages and JSON-lines click files, decoded into wire clicks.

Both carry one JSON click per message or line. Decoding keeps the five fields
as text; typing is left to the path operators (see `sources.clicks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.functions.columns import decode_click_json, strip_space, text_to_int
HOUR_MS = 3_600_000

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC: click
# times outside this range are not calendar times and get no partition.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def click_time(epochtime: str = "epochtime"):
    """The click time as a timestamp, or null when the text is not an integer
    or lies outside the calendar range; a bad value never fails a query."""
    epoch = text_to_int(epochtime, "bigint")
    return F.when(epoch.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(epoch))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The five click fields, as text, of every message (tombstones and
    redeliveries included). The value is read as UTF-8; a value that is not
    one JSON object gives five nulls. The key is not used."""
    return messages.select(*keep, F.inline_outer(F.array(decode_click_json(F.col("value").cast("string")))))


def decode_json_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Click rows from lines of JSON-lines files (file_name, line_no, line).

    Only files whose name starts with `clickstreams-<prefix>` are read when a
    prefix is given. Blank lines are dropped; a line that is not one JSON
    object gives five nulls."""
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(f"clickstreams-{prefix}"))
    lines = lines.where(strip_space("line") != F.lit(""))
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    return lines.select(*keep, F.inline_outer(F.array(decode_click_json("line"))))


def read_json_line_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Lines of the click files under `root` whose names start with
    `clickstreams-<prefix>`, as (file_name, line). The file listing is pruned
    by the name pattern before any file is opened."""
    text = spark.read.option("pathGlobFilter", f"clickstreams-{prefix}*").text(root)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def with_hour_partitions(clicks: DataFrame) -> DataFrame:
    """Adds year, month, day and hour of the click time (UTC), as zero-padded
    text for directory names (yyyy, MM, dd, HH). They are null when the time is
    not an integer."""
    ts = click_time()
    return clicks.withColumns({
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    })


def late_click_hours(messages: DataFrame) -> DataFrame:
    """Per event hour, the messages that arrived after the hour had ended:
    their number (redeliveries included) and the last arrival time. A ranking
    of such an hour is stale and can be rerun."""
    decoded = decode_messages(messages, keep=("timestamp",))
    epoch = text_to_int("epochtime", "bigint")
    hour_ms = epoch - F.pmod(epoch, F.lit(HOUR_MS))
    rows = decoded.where(epoch.between(MIN_EPOCH_MS, MAX_EPOCH_MS - HOUR_MS)).select(
        F.timestamp_millis(hour_ms).alias("hour_start"), "timestamp",
        F.timestamp_millis(hour_ms + F.lit(HOUR_MS)).alias("hour_end"))
    late = rows.where(F.col("timestamp") >= F.col("hour_end"))
    return late.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("late_messages"), F.max("timestamp").alias("last_arrival"))
