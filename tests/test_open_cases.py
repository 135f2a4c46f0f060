"""The live lists follow late clicks and restarts. The list of open cases equals the unresolved paths of the same clicks in batch,
after every run of the stream. All clicks are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clickpaths.operators.paths import resolve_paths
from clickpaths.schema import TYPED_CLICK
from clickpaths.streaming.ingest import finish
from clickpaths.streaming.open_cases import MOMENT, follow_open_cases, read_open_cases, reduce_clicks
from clickpaths.streaming.page_activity import follow_page_activity, read_page_activity


def plain_list(clicks):
    found = {}
    for user in {c[1] for c in clicks}:
        own = sorted((c[0], c[4], c[3]) for c in clicks if c[1] == user)
        still_open = own[max((i + 1 for i, c in enumerate(own) if c[1]), default=0):]
        if still_open:
            found[user] = (still_open[0][0], still_open[-1][0], len(still_open), still_open[-1][2])
    return found


def run(spark, folder, clicks):
    """Appends clicks to the stream's folder, runs the stream once and returns the list."""
    if clicks:
        spark.createDataFrame(clicks, TYPED_CLICK).coalesce(1).write.mode("append").parquet(f"{folder}/clicks")
    stream = spark.readStream.schema(TYPED_CLICK).parquet(f"{folder}/clicks")
    finish(follow_open_cases(stream, f"{folder}/changes", f"{folder}/checkpoint", once=True), 120)
    return {row.userid: tuple(row)[1:] for row in read_open_cases(spark, f"{folder}/changes").collect()}


def test_late_clicks_and_restarts(spark, tmp_path):
    seen = []
    for clicks in (
        [(50, 1, 0, 5, False), (60, 1, 0, 6, False), (60, 1, 0, 9, False), (10, 2, 0, 1, True), (5, 3, 0, 2, False)],
        [(55, 1, 0, 7, True), (9, 2, 0, 4, False), (4, 3, 0, 8, False)],   # late: cuts 1 short, 2 stays resolved, 3 began earlier
        [(60, 1, 0, 3, False), (11, 2, 0, 7, False), (5, 3, 0, 1, True)],  # 3 is closed within the millisecond of its last click
        [],                                                               # a restart without news
        [(60, 1, 0, 2, True), (12, 2, 0, 7, False), (12, 2, 0, 7, False)],
    ):
        seen += clicks
        assert run(spark, tmp_path, clicks) == plain_list(seen)
    assert plain_list(seen) == {2: (11, 12, 3, 7)}


def test_equals_the_unresolved_paths_in_batch(spark, tmp_path):
    rng, seen = random.Random(3), []
    for _ in range(4):
        clicks = [(rng.randint(0, 300), rng.randint(1, 12), rng.randint(0, 9), rng.randint(0, 9), rng.random() < 0.15) for _ in range(150)]
        seen += clicks
        found = run(spark, tmp_path, clicks)
        assert found == plain_list(seen)
    paths = resolve_paths(spark.createDataFrame(seen, TYPED_CLICK)).where("not resolved")
    assert {row.userid: (row.n, row.last) for row in paths.select("userid", F.size("path").alias("n"), F.element_at("path", -1).alias("last")).collect()} == {
        user: (case[2], case[3]) for user, case in found.items()}


def test_page_activity_counts_late_clicks_in_their_hour(spark, tmp_path):
    hour = 3_600_000
    for clicks, expected in (
        ([(5, 1, 0, 7, False), (6, 1, 0, 7, True), (7, 2, 0, 7, False), (hour, 1, 0, 7, True)], [(0, 7, 3, 2, 1), (hour, 7, 1, 1, 1)]),
        ([(8, 1, 0, 7, False), (9, 3, 0, 7, True), (-1, 3, 0, 7, True)], [(-hour, 7, 1, 1, 1), (0, 7, 5, 3, 2), (hour, 7, 1, 1, 1)]),
    ):
        spark.createDataFrame(clicks, TYPED_CLICK).coalesce(1).write.mode("append").parquet(f"{tmp_path}/clicks")
        stream = spark.readStream.schema(TYPED_CLICK).parquet(f"{tmp_path}/clicks")
        finish(follow_page_activity(stream, f"{tmp_path}/figures", f"{tmp_path}/checkpoint", once=True), 120)
        found = read_page_activity(spark, f"{tmp_path}/figures").collect()
        assert sorted(tuple(row)[:5] for row in found) == expected


def test_a_busy_customer_reaches_the_state_as_one_row():
    """Most clicks of a task are settled by a later one that resolved the case."""
    n = 1_000_000
    times = np.random.default_rng(1).permutation(n)
    columns = [np.where(times % 2, 7, 8).astype(np.int32), times, (times % 5).astype(np.int32), times // 2 % 1000 == 900]
    batches = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["userid", "epochtime", "pageid_target", "case_status"])
    packed = pa.Table.from_batches(list(reduce_clicks(batches.slice(i, 10_000) for i in range(0, n, 10_000)))).to_pylist()
    assert [(row["userid"], row["resolved"]) for row in packed] == [(7, n - 199), (8, n - 200)]
    found = np.frombuffer(packed[0]["moments"], MOMENT)
    assert found["time"].tolist() == list(range(n - 197, n, 2)) and set(found["clicks"]) == {1}


def test_a_late_click_cuts_a_long_open_case(spark, tmp_path):
    first = [(i // 2, 1, 0, i % 7, False) for i in range(9000)]
    seen = []
    for clicks in (first, [(i, 1, 0, 3, False) for i in range(4500, 6000)], [(2000, 1, 0, 1, True)], [(5998, 1, 0, 1, True)], [(9000, 1, 0, 1, True)]):
        seen += clicks
        assert run(spark, tmp_path, clicks) == plain_list(seen)
