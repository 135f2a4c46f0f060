"""Jobs that read messages, click files and stored results, or write outputs.

Each job takes a session and the folder holding the input tables. Jobs that
write put their output in a fresh folder under the shared work folder (see
`clickpaths.config.shared_dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.config import new_work_dir
from clickpaths.operators import paths, ranking
from clickpaths.plans.catalog import read_table, stream_path
from clickpaths.plans.master_jobs import (
    DAY,
    SANKEY_PAGE,
    TOP,
    partition_ranking,
    partition_rankings,
    rank_partition,
    typed_clicks,
)
from clickpaths.schema import JSON_LINE, PARTITION_FIELDS
from clickpaths.sources import clicks as click_source
from clickpaths.sources import exports, maintenance, messages, results
from clickpaths.streaming import ingest, open_cases, page_activity, publish

DAY_PREFIX = "20250604"
TOPIC = "support-clicks"


def _usable(decoded: DataFrame) -> DataFrame:
    typed = click_source.typed_clicks(decoded)
    return click_source.usable_clicks(typed).select(
        "epochtime", "userid", "pageid_origin", "pageid_target", "case_status")


# Messages ---------------------------------------------------------------------

def decode_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the click topic decoded into the five text fields."""
    return messages.decode_messages(read_table(spark, root, "click_messages"))


def late_click_hours(spark: SparkSession, root: str) -> DataFrame:
    """Event hours that received messages after they had ended."""
    return messages.late_click_hours(read_table(spark, root, "click_messages"))


def ingest_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the click messages into a new hour-partitioned master table
    (run once over everything available) and returns the table read back from
    its root."""
    work = new_work_dir(spark, "ingest")
    settings = ingest.IngestSettings(table_path=f"{work}/click_master", checkpoint=f"{work}/checkpoint")
    source = ingest.read_message_files(spark, stream_path(root, "click_messages"))
    ingest.ingest_available(spark, source, settings)
    return ingest.read_ingested(spark, settings)


def stream_day_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Streams the messages into the master table, then ranks the paths of one
    day read back from that table's root."""
    table = ingest_click_stream(spark, root)
    year, month, day = DAY
    return partition_ranking(table, {"year": year, "month": month, "day": day}, TOP)


def stream_open_cases(spark: SparkSession, root: str) -> DataFrame:
    """Streams the click messages and returns the customers whose case is unresolved
    once all are read, with how far they have clicked."""
    work = new_work_dir(spark, "open-cases")
    clicks = _usable(messages.decode_messages(ingest.read_message_files(spark, stream_path(root, "click_messages"))))
    ingest.finish(open_cases.follow_open_cases(clicks, f"{work}/changes", f"{work}/checkpoint", once=True))
    return open_cases.read_open_cases(spark, f"{work}/changes")


def publish_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the typed clicks of the master table as keyed messages, writes
    them in the topic's row layout, and reads the written messages back."""
    out = f"{new_work_dir(spark, 'publish')}/{TOPIC}"
    publish.write_message_files(publish.encode_clicks(typed_clicks(spark, root)), out, TOPIC)
    return publish.read_message_archive(spark, out).select("key", "value")


def stream_page_activity(spark: SparkSession, root: str) -> DataFrame:
    """Streams the click messages and returns the figures of each hour and page once all
    are read."""
    work = new_work_dir(spark, "page-activity")
    clicks = _usable(messages.decode_messages(ingest.read_message_files(spark, stream_path(root, "click_messages"))))
    ingest.finish(page_activity.follow_page_activity(clicks, f"{work}/figures", f"{work}/checkpoint", once=True))
    return page_activity.read_page_activity(spark, f"{work}/figures")


def refresh_hour_rankings(click_messages: DataFrame, table: DataFrame, path: str) -> DataFrame:
    """Ranks those hours of the master table anew for which late messages arrived, and
    replaces their rankings in the store at `path`. Returns the hours."""
    late = messages.late_click_hours(click_messages).select("hour_start")
    stale = maintenance.select_hours(table, late)
    hours = stale.select(*PARTITION_FIELDS).distinct()
    maintenance.replace_hour_rankings(partition_rankings(stale, list(PARTITION_FIELDS)), hours, path)
    return hours


def stale_hour_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed rankings of all hours with late messages, read back from the store."""
    path = f"{new_work_dir(spark, 'hour-rankings')}/rankings"
    refresh_hour_rankings(read_table(spark, root, "click_messages"), read_table(spark, root, "click_master"), path)
    return maintenance.read_hour_rankings(spark, path)


def compact_master_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the master table with redelivered clicks once and few files per hour,
    and returns the new table read back."""
    path = f"{new_work_dir(spark, 'compact')}/click_master"
    maintenance.compact_table(read_table(spark, root, "click_master"), path)
    return maintenance.read_stored(spark, path)


def backfill_click_files(spark: SparkSession, root: str) -> DataFrame:
    """Stores the master table by hour, adds the clicks of the JSON-lines files that it
    does not hold yet, and returns it read back."""
    path = f"{new_work_dir(spark, 'backfill')}/click_master"
    maintenance.write_hours(read_table(spark, root, "click_master"), path)
    maintenance.backfill_table(spark, path, messages.decode_json_lines(read_table(spark, root, "click_json_lines")))
    return maintenance.read_stored(spark, path)


# JSON-lines click files ---------------------------------------------------------

def parse_click_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The click lines of the files of one day stamp, decoded."""
    return messages.decode_json_lines(read_table(spark, root, "click_json_lines"), DAY_PREFIX)


def json_lines_path_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Path frequencies over all JSON-lines click files."""
    decoded = messages.decode_json_lines(read_table(spark, root, "click_json_lines"))
    return ranking.path_frequencies(paths.path_occurrences(_usable(decoded)))


def json_lines_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most frequent paths of all JSON-lines click files, numbered and
    shown as text, to set beside the master table's ranking."""
    return ranking.ranked_labels(ranking.top_paths(json_lines_path_frequencies(spark, root)))


def stream_publish_click_files(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the lines of all click files as keyed messages, as a stream, and returns
    the topic read back: the key and the five fields of each message."""
    work = new_work_dir(spark, "publish-files")
    settings = publish.PublishSettings(TOPIC, f"{work}/checkpoint", archive=f"{work}/{TOPIC}")
    lines = spark.readStream.schema(JSON_LINE).parquet(stream_path(root, "click_json_lines"))
    ingest.finish(publish.publish_lines(lines, settings, once=True))
    topic = publish.read_message_archive(spark, settings.archive)
    return messages.decode_messages(topic, keep=("key",)).withColumnRenamed("key", "message_key")


def count_prefix_paths(lines: DataFrame, prefix: str, results_root: str,
                       started_at: dt.datetime) -> str:
    """The count job: the number of distinct paths in the click files whose
    names start with `clickstreams-<prefix>`, written as one header-less CSV
    line under `<results_root>/results-<prefix>-<start time>`. The file
    selection, not event time, bounds the paths. Returns the folder."""
    decoded = messages.decode_json_lines(lines, prefix)
    count = ranking.distinct_path_count(paths.path_occurrences(_usable(decoded)))
    folder = exports.count_folder(results_root, prefix, started_at)
    exports.write_count_csv(count, folder)
    return folder


def count_day_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """The number of distinct paths in the click files of one day stamp,
    written as one header-less CSV line and read back."""
    started = dt.datetime.now(dt.timezone.utc)
    folder = count_prefix_paths(read_table(spark, root, "click_json_lines"), DAY_PREFIX,
                                new_work_dir(spark, "counts"), started)
    return exports.read_count_csv(spark, folder)


# Batch outputs ------------------------------------------------------------------

def rank_day_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ranks one day of the master table and writes the top paths as JSON
    lines under results/<day folder>; returns the written ranking."""
    year, month, day = DAY
    day_dir = f"year={year:04d}/month={month:02d}/day={day:02d}"
    folder = rank_partition(read_table(spark, root, "click_master"), day_dir,
                            f"{new_work_dir(spark, 'rank')}/results", TOP)
    return results.read_ranking(spark, folder)


def export_clicks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the usable clicks of the master table as CSV with a header and
    returns the folder read back, typed."""
    folder = f"{new_work_dir(spark, 'export')}/clicks"
    clicks = click_source.usable_clicks(click_source.typed_clicks(read_table(spark, root, "click_master")))
    exports.ClickCsvExport(folder).flush(clicks)
    return exports.read_clicks_csv(spark, folder)


# Results store ------------------------------------------------------------------

def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_objects").select("object_key", "line")


def list_result_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ranking runs held in the results store."""
    return results.list_runs(_objects(spark, root))


def load_run_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ranking run, as (run_id, path, count)."""
    return results.load_rankings(_objects(spark, root))


def show_run_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Every run's ranking numbered by count, with paths as text."""
    return results.show_rankings(results.load_rankings(_objects(spark, root)))


def run_sankey_edges(spark: SparkSession, root: str) -> DataFrame:
    """Per ranking run, the Sankey edges into page 1."""
    rankings = results.load_rankings(_objects(spark, root)).where(F.size("path") > 0)
    return ranking.sankey_edges(rankings, SANKEY_PAGE)
