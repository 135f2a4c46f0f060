"""Decoding, encoding, file sinks and the results store."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clickpaths.operators import paths, ranking
from clickpaths.plans import io_jobs, master_jobs
from clickpaths.sources import clicks as click_source
from clickpaths.sources import exports, messages, results
from clickpaths.streaming import publish

TYPED_DDL = "epochtime bigint, userid int, pageid_origin int, pageid_target int, case_status boolean"


def test_decode_handles_every_message_shape(spark):
    # Made-up message values: the usual string form, the newer producer's
    # unquoted numbers and boolean, and values that are not one JSON object.
    values = [
        '{"epochtime": "1518483599999", "userid": "1", "pageid_origin": "3", "pageid_target": "5", '
        '"case_status": "False"}',
        '{"epochtime": 1518483600000, "userid": 7, "pageid_target": 2, "case_status": true, "ua": "x", '
        '"case_topic": "Ünicode"}',
        '  {"userid": "9", "pageid_origin": null}\r',
        "{bad", "null", "[]", "", None, '{"userid": "x"',
    ]
    df = spark.createDataFrame([(bytearray(v.encode()) if v is not None else None, i) for i, v in enumerate(values)],
                               "value binary, offset int")
    got = {r.offset: tuple(r)[1:] for r in messages.decode_messages(df, keep=("offset",)).collect()}
    assert got[0] == ("1518483599999", "1", "3", "5", "False")
    assert got[1] == ("1518483600000", "7", None, "2", "true")
    assert got[2] == (None, "9", None, None, None)
    for i in range(3, 9):
        assert got[i] == (None,) * 5


def test_typing_rules(spark):
    # Made-up dirty field values of the kinds the master table holds.
    rows = [(" 0012 ", "007", "-1", " 3", "True "), ("NaN", "anonymous", "home", "", "unknown"),
            ("1749000000000", "-", "99999999999", "07", "yes"), ("", "", None, "1", "0"),
            ("+5", "1.0", "2", "3", "n")]
    df = spark.createDataFrame(rows, "epochtime string, userid string, pageid_origin string, "
                                     "pageid_target string, case_status string")
    got = [tuple(r) for r in click_source.typed_clicks(df).collect()]
    assert got == [(12, 7, -1, 3, True), (None, None, None, None, None),
                   (1749000000000, None, None, 7, True), (None, None, None, 1, False),
                   (5, None, 2, 3, False)]


def test_encode_then_decode_and_type_gives_the_row_back(spark):
    rows = [(1749000000000, 7, None, 3, True), (-5, 0, 12, 0, False), (1, 2, 3, 4, None),
            (None, 9, None, None, None)]
    typed = spark.createDataFrame(rows, TYPED_DDL)
    enc = publish.encode_clicks(typed)
    values = [json.loads(r.value) for r in enc.collect()]
    assert values[0] == {"epochtime": "1749000000000", "userid": "7", "pageid_target": "3", "case_status": "True"}
    assert [r.key for r in enc.collect()] == ["7", "0", "2", "9"]
    back = messages.decode_messages(enc.withColumn("value", F.col("value").cast("binary")), keep=())
    retyped = click_source.typed_clicks(back).collect()
    assert [tuple(r) for r in retyped] == rows


def test_typing_the_text_form_is_identity(spark):
    rows = [(1749000000000, 7, None, 3, True), (-5, 0, 12, 0, False), (None, None, None, None, None)]
    typed = spark.createDataFrame(rows, TYPED_DDL)
    text = typed.select(*[F.col(c).cast("string").alias(c) for c in typed.columns])
    assert [tuple(r) for r in click_source.typed_clicks(text).collect()] == rows


def test_hour_partitions_are_zero_padded_utc(spark):
    df = spark.createDataFrame([("1518483599999",), ("1518483600000",), ("x",)], "epochtime string")
    got = [tuple(r)[1:] for r in messages.with_hour_partitions(df).collect()]
    assert got == [("2018", "02", "13", "00"), ("2018", "02", "13", "01"), (None, None, None, None)]


def test_approx_distinct_is_within_ten_percent(spark, sf001):
    exact = master_jobs.distinct_path_count(spark, sf001).first()[0]
    approx = master_jobs.approx_distinct_path_count(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.1 * exact


def test_csv_export_replaces_then_appends(spark, tmp_path):
    folder = str(tmp_path / "clicks")
    spark.range(3).write.csv(folder)
    clicks = spark.createDataFrame([(1, 1, None, 2, True), (2, 1, 2, 3, False)], TYPED_DDL)
    export = exports.ClickCsvExport(folder)
    export.flush(clicks)
    assert sorted(tuple(r) for r in exports.read_clicks_csv(spark, folder).collect()) == [
        (1, 1, None, 2, True), (2, 1, 2, 3, False)]
    export.flush(clicks)
    assert exports.read_clicks_csv(spark, folder).count() == 4
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name)) as f:
                lines = f.read().splitlines()
            if lines:
                assert lines[0] == "epochtime,userid,pageid_origin,pageid_target,case_status"
                assert all(line.split(",")[-1] in ("True", "False") for line in lines[1:])


def test_ranking_write_refuses_an_existing_run(spark, tmp_path):
    top = spark.createDataFrame([([3, 5], 12), ([], 4)], "path array<int>, count bigint")
    folder = results.write_ranking(top, str(tmp_path / "results"), "day=04")
    assert sorted(tuple(r) for r in results.read_ranking(spark, folder).collect()) == [([], 4), ([3, 5], 12)]
    with pytest.raises(Exception):
        results.write_ranking(top, str(tmp_path / "results"), "day=04")


def test_count_csv_is_one_headerless_line(spark, tmp_path):
    folder = exports.count_folder(str(tmp_path), "20250604", dt.datetime(2025, 6, 4, 9, 30, 5))
    assert folder.endswith("results-20250604-20250604T093005")
    exports.write_count_csv(spark.createDataFrame([(398,)], "distinct_paths bigint"), folder)
    text = "".join(open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n.endswith(".csv"))
    assert text.strip() == "398"


def test_results_store_read_from_files(spark, tmp_path):
    root = str(tmp_path / "store")
    ranking_a = spark.createDataFrame([([1], 5), ([2, 1], 3)], "path array<int>, count bigint")
    ranking_b = spark.createDataFrame([([2, 1], 3)], "path array<int>, count bigint")
    results.write_ranking(ranking_a, f"{root}/results", "clicks-000/day=04/run=0001")
    results.write_ranking(ranking_b.repartition(2), f"{root}/results", "clicks-000/day=05/run=0002")
    os.makedirs(f"{root}/results/clicks-000/counts-1")
    with open(f"{root}/results/clicks-000/counts-1/part-0.csv", "w") as f:
        f.write("12\n")
    objects = results.read_results_store(spark, root)
    runs = sorted(r.run_id for r in results.list_runs(objects).collect())
    assert runs == ["results/clicks-000/day=04/run=0001", "results/clicks-000/day=05/run=0002"]
    shown = results.show_rankings(results.load_rankings(objects)).where("run_id LIKE '%0001'").orderBy("rank")
    assert [(r["rank"], r.path_label, r["count"]) for r in shown.collect()] == [(1, "[1]", 5), (2, "[2, 1]", 3)]
    edges = ranking.sankey_edges(results.load_rankings(objects), 1).collect()
    assert sorted((r.source, r.weight) for r in edges) == [("[2]", 3), ("[2]", 3), ("self", 5)]


def test_results_store_listing_rules(spark):
    # Made-up object keys: ranking parts, markers, checksums, an empty part and a CSV count.
    keys = [("r/a/part-0.json", '{"value":[1],"count":2}'), ("r/a/_SUCCESS", None),
            ("r/a/.part-0.json.crc", None), ("r/b/part-0.json", None), ("r/c/x.csv", "3"),
            ("r/d/part-0.json", '{"value":[],"count":1}'), ("r/d/part-1.json", '{"value":[],"count":1}')]
    objects = spark.createDataFrame(keys, "object_key string, line string")
    assert sorted(r.run_id for r in results.list_runs(objects).collect()) == ["r/a", "r/d"]
    shown = results.show_rankings(results.load_rankings(objects)).where("run_id = 'r/d'").collect()
    assert sorted((r["rank"], r.path_label) for r in shown) == [(1, "[]"), (2, "[]")]


def test_published_messages_read_back_equal_the_encoded_ones(spark, sf001):
    out = io_jobs.publish_click_messages(spark, sf001)
    enc = master_jobs.encode_click_messages(spark, sf001)
    assert out.exceptAll(enc).count() == 0 and enc.exceptAll(out).count() == 0


def test_message_archive_partitions_by_key(spark, tmp_path):
    msgs = spark.createDataFrame([("1", "{}"), ("1", "{}"), ("2", "{}")], "key string, value string")
    path = str(tmp_path / "topic")
    publish.write_message_files(msgs, path, "support-clicks", partitions=4)
    back = publish.read_message_archive(spark, path)
    parts = back.groupBy("key").agg(F.count_distinct("partition").alias("n")).collect()
    assert all(r.n == 1 for r in parts)
    assert back.count() == 3


def test_json_line_files_read_by_prefix(spark, tmp_path):
    folder = tmp_path / "clicks"
    folder.mkdir()
    (folder / "clickstreams-20250604T000000-1.json").write_text(
        '{"epochtime": "1", "userid": "1", "pageid_target": "2", "case_status": "True"}\r\n\n')
    (folder / "clickstreams-20250605T000000-2.json").write_text(
        '{"epochtime": "1", "userid": "1", "pageid_target": "3", "case_status": "True"}\n')
    lines = messages.read_json_line_files(spark, str(folder), "20250604")
    decoded = messages.decode_json_lines(lines.withColumn("line_no", F.lit(0)))
    clicks = click_source.usable_clicks(click_source.typed_clicks(decoded))
    freq = ranking.path_frequencies(paths.path_occurrences(
        clicks.select("epochtime", "userid", "pageid_origin", "pageid_target", "case_status"))).collect()
    assert [(r.path, r["count"]) for r in freq] == [([2], 1)]
