"""The ingest stream: hour partitions, the null partition, restarts, and the
day ranking read back from the table's root."""

import pytest
from pyspark.sql import functions as F

from clickpaths.operators import paths, ranking
from clickpaths.schema import MESSAGE
from clickpaths.sources import clicks as click_source
from clickpaths.streaming import ingest

# Made-up messages: two clicks one millisecond apart across an hour boundary,
# and a value that is not JSON.
MESSAGES = [
    '{"epochtime": "1518483599999", "userid": "1", "pageid_origin": "3", "pageid_target": "5", "case_status": "False"}',
    '{"epochtime": "1518483600000", "userid": "1", "pageid_origin": "5", "pageid_target": "7", "case_status": "True"}',
    "{bad",
]


def write_messages(spark, folder, values, first_offset=0):
    rows = [(b"1", v.encode(), "support-clicks", 0, first_offset + i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("append").parquet(folder)


def day_paths(table, hour=None):
    rows = click_source.select_partition(table, 2018, 2, 13, hour)
    clicks = click_source.usable_clicks(click_source.typed_clicks(rows)).select(
        "epochtime", "userid", "pageid_origin", "pageid_target", "case_status")
    return sorted(r.path for r in paths.resolve_paths(clicks).collect())


@pytest.fixture
def settings(tmp_path):
    return ingest.IngestSettings(table_path=str(tmp_path / "master"), checkpoint=str(tmp_path / "checkpoint"))


def test_ingest_partitions_restart_and_resolution(spark, tmp_path, settings):
    source_dir = str(tmp_path / "topic")
    write_messages(spark, source_dir, MESSAGES)
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    table = ingest.read_ingested(spark, settings)
    parts = sorted((r.year or 0, r.month or 0, r.day or 0, r.hour or 0) for r in table.collect())
    assert parts == [(0, 0, 0, 0), (2018, 2, 13, 0), (2018, 2, 13, 1)]
    assert (tmp_path / "master" / "year=2018" / "month=02" / "day=13" / "hour=00").is_dir()
    assert (tmp_path / "master" / "year=__HIVE_DEFAULT_PARTITION__").is_dir()

    # A restart with nothing new adds nothing; one new message adds one row.
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    assert ingest.read_ingested(spark, settings).count() == 3
    write_messages(spark, source_dir, [MESSAGES[0].replace("1518483599999", "1518483599000")], 3)
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    table = ingest.read_ingested(spark, settings)
    assert table.count() == 4

    assert day_paths(table) == [[5, 5, 7]]
    assert day_paths(table, 0) == [[5, 5]]
    assert day_paths(table, 1) == [[7]]


def test_late_click_lands_in_its_own_hour(spark, tmp_path, settings):
    source_dir = str(tmp_path / "topic")
    write_messages(spark, source_dir, MESSAGES[:2])
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    late = MESSAGES[0].replace("1518483599999", "1518480000000")
    write_messages(spark, source_dir, [late], 2)
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    table = ingest.read_ingested(spark, settings)
    assert table.where("hour = 0").count() == 2
    top = ranking.top_paths(ranking.path_frequencies(paths.path_occurrences(
        click_source.usable_clicks(click_source.typed_clicks(table)).select(
            "epochtime", "userid", "pageid_origin", "pageid_target", "case_status"))))
    assert [(r.path, r["count"]) for r in top.collect()] == [([5, 5, 7], 1)]


def test_uncommitted_files_are_ignored_from_the_root(spark, tmp_path, settings):
    source_dir = str(tmp_path / "topic")
    write_messages(spark, source_dir, MESSAGES[:1])
    ingest.ingest_available(spark, ingest.read_message_files(spark, source_dir), settings)
    stray = tmp_path / "master" / "year=2018" / "month=02" / "day=13" / "hour=00"
    spark.createDataFrame([("9", "9", "9", "9", "True")],
                          "epochtime string, userid string, pageid_origin string, pageid_target string, "
                          "case_status string").write.mode("append").parquet(str(stray))
    assert ingest.read_ingested(spark, settings).count() == 1


def test_processing_time_query_runs_until_stopped(spark, tmp_path, settings):
    source_dir = str(tmp_path / "topic")
    write_messages(spark, source_dir, MESSAGES)
    query = ingest.persist_stream(ingest.read_message_files(spark, source_dir),
                                  ingest.IngestSettings(settings.table_path, settings.checkpoint, trigger="1 second"))
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert ingest.read_ingested(spark, settings).count() == 3
