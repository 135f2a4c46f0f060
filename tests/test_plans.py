"""Physical plans: everything stays in the JVM, scans read only what they need,
and no user's history is ordered in a single window partition."""

import pytest

from clickpaths.plans import event_jobs, io_jobs, master_jobs
from clickpaths.sources import clicks as click_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    master_jobs.ranked_top_paths, master_jobs.path_records, master_jobs.daily_path_summary,
    master_jobs.turnaround_rates, master_jobs.user_histories, master_jobs.derive_click_origin,
    event_jobs.events_top_paths, io_jobs.json_lines_path_frequencies, io_jobs.show_run_rankings,
    io_jobs.late_click_hours,
])
def test_no_python_evaluation(spark, sf001, job):
    text = executed(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_click_fields(spark, sf001):
    text = executed(master_jobs.path_frequencies(spark, sf001))
    assert "ReadSchema: struct<epochtime:string,userid:string,pageid_origin:string,pageid_target:string," \
           "case_status:string>" in text


def test_histories_are_ordered_per_user_and_chunk(spark, sf001):
    text = executed(master_jobs.path_frequencies(spark, sf001))
    assert "hashpartitioning(userid" in text and "chunk" in text
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("chunk" in line or "specifiedwindowframe" in line for line in windows)


def test_clicks_are_sorted_once_for_their_order(spark, sf001):
    text = executed(master_jobs.path_frequencies(spark, sf001))
    # One window over the clicks of each chunk, and one over the chunks of each history.
    keys = [line.split("], [")[-2] for line in text.splitlines() if " Window [" in line]
    assert sorted(key.count("#") for key in keys) == [1, 2]


@pytest.mark.parametrize("job", [master_jobs.flag_turnarounds, master_jobs.turnaround_rates, master_jobs.unexpected_turnarounds,
                                 master_jobs.page_outcomes, master_jobs.site_change_comparison, event_jobs.events_turnarounds])
def test_page_statistics_gather_no_paths(spark, sf001, job):
    assert "collect_list" not in executed(job(spark, sf001))


def test_hour_filter_reaches_the_scan(spark, sf001):
    text = executed(master_jobs.clicks_for_hour(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), IsNotNull(hour), " \
           "EqualTo(year,2025)" in text


def test_partition_values_prune_a_partitioned_table(spark, tmp_path):
    rows = [("1", "1", "1", "1", "True", y, 6, d, h) for y in (2024, 2025) for d in (3, 4) for h in (1, 2)]
    df = spark.createDataFrame(rows, "epochtime string, userid string, pageid_origin string, "
                                     "pageid_target string, case_status string, year int, month int, "
                                     "day int, hour int")
    path = str(tmp_path / "master")
    df.write.partitionBy("year", "month", "day", "hour").parquet(path)
    scan = click_source.scan_clicks(spark, path, 2025, 6, 4)
    text = executed(scan)
    assert "PartitionFilters: [" in text and "(year#" in text and "= 2025)" in text
    assert scan.count() == 2


def test_hourly_ranking_limits_groups_before_the_shuffle(spark, sf001):
    text = executed(master_jobs.hourly_path_rankings(spark, sf001))
    assert "WindowGroupLimit" in text


def test_top_paths_use_a_bounded_sort(spark, sf001):
    text = executed(master_jobs.ranked_top_paths(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_preview_broadcasts_only_the_chosen_users(spark, sf001):
    text = executed(master_jobs.preview_user_paths(spark, sf001))
    assert "BroadcastExchange" in text and "TakeOrderedAndProject(limit=1" in text


def test_clicks_move_three_times_before_paths_are_counted(spark, sf001):
    """By click to collapse copies, by chunk to order them, and by path; the table of
    chunks moves besides, and shares the first of these shuffles at run time."""
    text = executed(master_jobs.path_frequencies(spark, sf001))
    assert text.count("Exchange hashpartitioning(userid") == 6 and text.count("Exchange hashpartitioning(path#") == 1


@pytest.mark.parametrize("job", [
    master_jobs.path_length_distribution, master_jobs.mean_path_length, master_jobs.path_length_variance,
    event_jobs.events_path_length_stats,
])
def test_lengths_are_summed_without_gathering_pages(spark, sf001, job):
    assert "collect_list" not in executed(job(spark, sf001))


def test_tasks_read_small_parts_unless_the_session_says_otherwise(spark, sf001):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for own, used in (("134217728b", "16m"), ("64m", "64m")):
            spark.conf.set(name, own)
            master_jobs.typed_clicks(spark, sf001)
            assert spark.conf.get(name) == used
    finally:
        spark.conf.set(name, before)


def test_tasks_take_small_parts_of_a_shuffle_unless_the_session_says_otherwise(spark, sf001):
    parts, limit = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(parts, None), spark.conf.get(limit)
    try:
        for own, used in (("67108864b", ("1000", "16m")), ("32m", (None, "32m"))):
            spark.conf.unset(parts)
            spark.conf.set(limit, own)
            master_jobs.hourly_path_rankings(spark, sf001)
            assert (spark.conf.get(parts, None), spark.conf.get(limit)) == used
    finally:
        spark.conf.unset(parts)
        if before[0]:
            spark.conf.set(parts, before[0])
        spark.conf.set(limit, before[1])
