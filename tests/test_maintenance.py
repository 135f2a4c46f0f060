"""Compacting the master table and refreshing the rankings of single hours. All rows
are made up for the tests."""

from collections import Counter

import pytest

from clickpaths.plans.io_jobs import refresh_hour_rankings
from clickpaths.schema import MASTER_TABLE, MESSAGE, WIRE_CLICK
from clickpaths.sources.maintenance import (
    backfill_table,
    compact_table,
    read_hour_rankings,
    read_stored,
    replace_hour_rankings,
    write_hours,
)
from clickpaths.streaming import ingest

HOUR = 1_749_031_200_000  # 2025-06-04 10:00 UTC
HOURS = "year int, month int, day int, hour int"


def row(minute, page, hour=10, status="True", user="1"):
    return (str(HOUR + (hour - 10) * 3_600_000 + minute * 60_000), user, None, page, status, 2025, 6, 4, hour)


def files_by_hour(path):
    return Counter(str(file.parent.relative_to(path)) for file in path.rglob("*.parquet"))


def test_compaction_keeps_every_different_row_once(spark, tmp_path):
    nothing = (None,) * 9
    rows = [row(1, "7"), row(1, "7"), row(1, "07"), row(1, " 7"), row(1, "7", status="true"), row(2, None, 11), row(2, None, 11),
            nothing, nothing, (None, "1", *[None] * 7), (None, "1", *[None] * 7)]
    table = spark.createDataFrame(rows * 3, MASTER_TABLE).repartition(9)
    compact_table(table, f"{tmp_path}/a")
    found = Counter(map(tuple, read_stored(spark, f"{tmp_path}/a").collect()))
    assert found == Counter({**dict.fromkeys(rows, 1), nothing: 6})
    assert set(files_by_hour(tmp_path / "a").values()) == {1}
    compact_table(read_stored(spark, f"{tmp_path}/a"), f"{tmp_path}/b")
    assert Counter(map(tuple, read_stored(spark, f"{tmp_path}/b").collect())) == found
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        compact_table(table, f"{tmp_path}/a")


def test_files_per_hour_follow_the_size_of_the_data(spark, tmp_path):
    rows = spark.range(60_000).selectExpr(
        "cast(id as string) epochtime", "uuid() userid", "'1' pageid_origin", "'2' pageid_target", "'True' case_status",
        "2025 year", "6 month", "4 day", "if(id < 100, 1, 2) hour").repartition(12)
    # Sizes at which this small table counts as large.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10KB"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        compact_table(rows, f"{tmp_path}/table")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = {hour[-7:]: count for hour, count in files_by_hour(tmp_path / "table").items()}
    assert files["hour=01"] == 1 and 3 <= files["hour=02"] <= 12
    assert read_stored(spark, f"{tmp_path}/table").count() == 60_000


def test_backfill_writes_one_file_per_hour(spark, tmp_path):
    values = [f'{{"epochtime":"{HOUR + i * 600_000}","userid":"{i}"}}'.encode() for i in range(60)]
    messages = spark.createDataFrame([(b"1", value, "t", 0, i, None, 0) for i, value in enumerate(values)], MESSAGE)
    messages.selectExpr("key", "value", "topic", "partition", "offset", "now() timestamp", "timestampType").repartition(10).write.parquet(f"{tmp_path}/topic")
    settings = ingest.IngestSettings(f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    ingest.ingest_available(spark, ingest.read_message_files(spark, f"{tmp_path}/topic"), settings)
    files = files_by_hour(tmp_path / "table")
    assert len(files) == 10 and set(files.values()) == {1} and ingest.read_ingested(spark, settings).count() == 60


def test_only_hours_with_late_messages_are_ranked_anew(spark, tmp_path):
    store = tmp_path / "rankings"
    stored = [(2025, 6, 4, hour, [99], hour) for hour in (9, 10, 11, 12)]
    hours = spark.createDataFrame([r[:4] for r in stored], HOURS)
    replace_hour_rankings(spark.createDataFrame(stored, f"{HOURS}, value array<int>, count bigint"), hours, str(store))
    untouched = {f: f.stat().st_mtime_ns for hour in (9, 12) for f in store.glob(f"**/hour={hour}/*.parquet")}
    assert len(untouched) == 2

    # Late: one message for 10:00 and one for 11:00. In time: one for 12:00.
    late = [(HOUR, 4_000), (HOUR + 3_600_000, 3_600), (HOUR + 7_200_000, 3_599)]
    messages = spark.createDataFrame([(f'{{"epochtime":"{ms}"}}'.encode(), ms // 1000 + delay) for ms, delay in late], "value binary, s bigint")
    # The 11:00 hour holds no click that can be ranked, so its old ranking goes.
    table = spark.createDataFrame([row(1, "7"), row(2, "8", status="False"), row(3, "7"), row(4, "7"), row(1, None, 11), row(5, "5", 12)], MASTER_TABLE)
    refresh_hour_rankings(messages.selectExpr("value", "timestamp_seconds(s) timestamp"), table, str(store))
    assert sorted(map(tuple, read_hour_rankings(spark, str(store)).collect())) == [
        (2025, 6, 4, 9, [99], 9), (2025, 6, 4, 10, [7], 2), (2025, 6, 4, 10, [8, 7], 1), (2025, 6, 4, 12, [99], 12)]
    assert {f: f.stat().st_mtime_ns for hour in (9, 12) for f in store.glob(f"**/hour={hour}/*.parquet")} == untouched


def test_backfill_adds_only_missing_clicks_once(spark, tmp_path):
    table = f"{tmp_path}/table"
    write_hours(spark.createDataFrame([row(1, "7"), row(1, "7"), (None,) * 9], MASTER_TABLE), table)
    before = {file: file.stat().st_mtime_ns for file in (tmp_path / "table").rglob("*.parquet")}
    new = [row(1, "07")[:5], row(2, "8", 11)[:5], ("soon", "1", None, None, None)]
    clicks = spark.createDataFrame([row(1, "7")[:5], *new, *new, (None,) * 5], WIRE_CLICK)
    for _ in range(2):
        backfill_table(spark, table, clicks)
        found = Counter(map(tuple, read_stored(spark, table).collect()))
        assert found == Counter([row(1, "7"), row(1, "7"), (None,) * 9, row(1, "07"), row(2, "8", 11), (*new[2], None, None, None, None)])
    assert before.items() <= {file: file.stat().st_mtime_ns for file in (tmp_path / "table").rglob("*.parquet")}.items()
