"""Inputs that once lost or changed rows: tables stored as folders, values that are
almost JSON, and result stores at unusual places. All values are made up."""

import os

import pytest

from clickpaths.functions.columns import decode_click_json, text_to_int
from clickpaths.plans.io_jobs import ingest_click_stream
from clickpaths.sources.clicks import typed_clicks, usable_clicks
from clickpaths.sources.messages import decode_messages
from clickpaths.sources.results import list_runs, read_results_store
from clickpaths.streaming import ingest


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/click_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/click_messages.parquet")
    assert ingest_click_stream(spark, str(tmp_path)).count() == ingest_click_stream(spark, sf001).count() == messages.count() > 0


def test_ingest_that_runs_out_of_time_says_so(spark, sf001, tmp_path):
    settings = ingest.IngestSettings(table_path=f"{tmp_path}/table", checkpoint=f"{tmp_path}/checkpoint")
    source = ingest.read_message_files(spark, f"{sf001}/click_messages.parque[t]")
    with pytest.raises(TimeoutError):
        ingest.ingest_available(spark, source, settings, timeout_s=0.001)


@pytest.mark.parametrize("value", [
    '{"userid":"1"} {"userid":"2"}', '{"userid":"1"},{"userid":"2"}', '{"userid":"1"} junk}', "{'userid':'1'}",
    '{"userid":"1"}],[{"userid":"2"}', '{"userid":"1"},"x":{"y":1}', "{bad", "null", "[]", "", '[{"userid":"1"}]',
    '{"userid":"1"}]} junk', '{"userid":"1"}]}', '{"userid":"1"}],"x":[{"userid":"2"}', '{"userid":"1"}}', '{"userid":"1"}]}}', '{"userid":01.5}'])
def test_only_one_json_object_counts(spark, value):
    row = spark.createDataFrame([(value,)], "v string").select(decode_click_json("v").alias("c")).first()
    assert set(row.c or [None]) == {None}


def test_one_json_object_with_nested_fields(spark):
    value = ' {"userid": 7, "case_status": true, "x": [[{"a": 1}], [{"b": "}],[{"}]]} '
    click = spark.createDataFrame([(value,)], "v string").select(decode_click_json("v").alias("c")).first().c
    assert (click.userid, click.case_status, click.pageid_target) == ("7", "true", None)


def test_numbers_keep_their_text(spark):
    value = r'{"epochtime":1.50,"userid":-2, "pageid_origin" : 1E3 ,"x":"\" 2.50,","pageid_target":"3.50, ","case_status":false}'
    click = spark.createDataFrame([(value,)], "v string").select(decode_click_json("v").alias("c")).first().c
    assert tuple(click) == ("1.50", "-2", "1E3", "3.50, ", "false")


def test_messages_are_parsed_once(spark):
    rows = spark.createDataFrame([(b'{"userid":"1"}', 0, 0)], "value binary, partition int, offset bigint")
    clicks = usable_clicks(typed_clicks(decode_messages(rows)))
    plan = clicks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2


@pytest.mark.parametrize("text, value", [("+5", 5), (" +05 ", 5), ("-5", -5), ("+-5", None), ("+", None), ("5+", None), ("+ 5", None)])
def test_signs_of_integers(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(text_to_int("v").alias("n")).first().n == value


@pytest.mark.parametrize("folder", ["store", "a store+more"])
def test_run_ids_do_not_depend_on_where_the_store_is(spark, tmp_path, folder):
    run = tmp_path / folder / "results" / "day=04"
    run.mkdir(parents=True)
    (run / "part-0.json").write_text('{"value":[3],"count":1}\n')
    for root in (f"{tmp_path}/{folder}", os.path.relpath(f"{tmp_path}/{folder}")):
        assert [r.run_id for r in list_runs(read_results_store(spark, root)).collect()] == ["results/day=04"]
