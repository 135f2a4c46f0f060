"""Small hand-built inputs with known answers: the documented example and
edge cases (ties, repeats, page 0, two resolutions in a row, unfinished tails).
"""

import pytest
from pyspark.sql import functions as F

from clickpaths.functions.columns import path_label
from clickpaths.operators import paths, ranking
from clickpaths.operators.sequence import sequence_clicks
from clickpaths.sources.clicks import partition_values, select_partition

CLICK_DDL = "epochtime bigint, userid int, pageid_origin int, pageid_target int, case_status boolean"


def clicks_df(spark, rows):
    return spark.createDataFrame(rows, CLICK_DDL)


@pytest.fixture
def documented(spark):
    # The five made-up clicks of the documented example (times in seconds, no origin).
    rows = [
        (1515764691, 1, None, 28, False),
        (1515764752, 2, None, 35, False),
        (1515764876, 2, None, 42, True),
        (1515764997, 1, None, 35, False),
        (1515765000, 1, None, 42, True),
    ]
    return clicks_df(spark, rows)


@pytest.fixture
def edge_cases(spark):
    # A one-page path, two resolutions in a row, a user who never resolves,
    # clicks out of arrival order, an unfinished tail, a timestamp tie and page 0.
    rows = [
        (10, 1, None, 5, True),
        (20, 1, None, 5, True),
        (10, 2, None, 5, False),
        (10, 3, None, 7, False),
        (30, 3, None, 7, False),
        (20, 3, None, 8, False),
        (40, 3, None, 5, True),
        (50, 3, None, 9, False),
        (10, 4, None, 5, True),
        (10, 4, None, 0, False),
    ]
    return clicks_df(spark, rows)


def ranking_rows(freq):
    top = ranking.top_paths(freq)
    return [(r["path"], r["count"]) for r in top.collect()]


def test_documented_path_records(documented):
    rec = paths.path_records(documented).orderBy("userid").collect()
    assert [(r.path_start, r.userid, r.path, r.path_length) for r in rec] == [
        (1515764691, 1, [28, 35, 42], 3),
        (1515764752, 2, [35, 42], 2),
    ]


def test_documented_counts_and_empty_paths(spark, documented):
    occ = paths.path_occurrences(documented)
    assert ranking.distinct_path_count(occ).first()[0] == 2
    seq = sequence_clicks(documented)
    with_empty = paths.path_occurrences(documented, sequenced=seq).unionByName(
        paths.trailing_empty_paths(documented, sequenced=seq))
    rows = ranking_rows(ranking.path_frequencies(with_empty))
    assert rows[0] == ([], 2)
    assert ranking.distinct_path_count(with_empty).first()[0] == 3


def test_documented_sankey(documented):
    freq = ranking.path_frequencies(paths.path_occurrences(documented))
    edges = {tuple(r) for r in ranking.sankey_edges(freq, 42).collect()}
    assert edges == {("[28, 35]", "42", 1), ("[35]", "42", 1)}


def test_edge_case_rankings(edge_cases):
    occ = paths.path_occurrences(edge_cases)
    assert ranking_rows(ranking.path_frequencies(occ)) == [
        ([5], 3), ([0, 5], 1), ([7, 8, 7, 5], 1), ([9], 1)]
    resolved = occ.where("resolved")
    assert ranking_rows(ranking.path_frequencies(resolved)) == [([5], 2), ([0, 5], 1), ([7, 8, 7, 5], 1)]


def test_edge_case_keep_empty(edge_cases):
    seq = sequence_clicks(edge_cases)
    occ = paths.path_occurrences(edge_cases, sequenced=seq).unionByName(
        paths.trailing_empty_paths(edge_cases, sequenced=seq))
    assert ranking_rows(ranking.path_frequencies(occ)) == [
        ([5], 3), ([], 2), ([0, 5], 1), ([7, 8, 7, 5], 1), ([9], 1)]


def test_summed_lengths_equal_those_of_whole_paths(edge_cases):
    columns = ["userid", "path_no", "resolved", "path_length", "occurrences"]
    whole = paths.path_occurrences(edge_cases).select(*columns).collect()
    assert sorted(map(tuple, paths.path_summaries(edge_cases).select(*columns).collect())) == sorted(map(tuple, whole))


def test_shortest_resolved_paths_keep_ties_and_count_longer_ones(spark):
    found = [([3, 5], 2), ([3, 4, 3, 5], 1), ([5], 4), ([1, 2, 9], 1), ([1, 3, 9], 3)]
    rows = ranking.shortest_paths(spark.createDataFrame(found, "path array<int>, count bigint")).collect()
    assert sorted((r.path, r.start_page, r.resolving_page, r.path_length, r["count"], r.group_paths, round(r.mean_length, 3))
                  for r in rows) == [([1, 2, 9], 1, 9, 3, 1, 4, 3.0), ([1, 3, 9], 1, 9, 3, 3, 4, 3.0),
                                     ([3, 5], 3, 5, 2, 2, 3, 2.667), ([5], 5, 5, 1, 4, 4, 1.0)]


def test_repeated_resolving_click_makes_one_page_paths(spark):
    # Three copies of one resolving click: it ends the open path once, then
    # each further copy is a one-page path of its own.
    rows = [(1, 1, None, 4, False), (2, 1, None, 6, True), (2, 1, None, 6, True), (2, 1, None, 6, True),
            (3, 1, None, 9, False)]
    got = paths.resolve_paths(clicks_df(spark, rows)).orderBy("path_no").collect()
    assert [(r.path_no, r.path, r.resolved) for r in got] == [
        (0, [4, 6], True), (1, [6], True), (2, [6], True), (3, [9], False)]
    steps = paths.assign_path_numbers(clicks_df(spark, rows)).orderBy("step").collect()
    assert [(r.step, r.path_no) for r in steps] == [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]


def test_ties_order_by_flag_then_page_then_origin(spark):
    rows = [(5, 1, 3, 2, False), (5, 1, None, 2, False), (5, 1, None, 1, True), (5, 1, None, 1, False)]
    got = paths.order_clicks(clicks_df(spark, rows)).orderBy("step").collect()
    assert [(r.case_status, r.pageid_target, r.pageid_origin) for r in got] == [
        (False, 1, None), (False, 2, None), (False, 2, 3), (True, 1, None)]


def test_derived_origin(spark):
    rows = [(1, 1, None, 4, False), (2, 1, None, 6, True), (3, 1, None, 9, False), (4, 1, None, 9, False)]
    got = paths.derive_click_origin(clicks_df(spark, rows)).orderBy("step").collect()
    assert [r.derived_origin for r in got] == [None, 4, None, 9]


def test_preview_takes_lowest_user(spark, edge_cases):
    got = paths.preview_paths(edge_cases, n=2).orderBy("userid").collect()
    assert [(r.userid, r.paths) for r in got] == [(1, [[5], [5]]), (2, [[5]])]


def test_user_histories_keep_repeats_in_order(spark):
    rows = [(3, 1, None, 9, False), (1, 1, None, 4, False), (1, 1, None, 4, False)]
    got = paths.user_histories(clicks_df(spark, rows)).first()
    assert got.n_clicks == 3
    assert [c.pageid_target for c in got.clicks] == [4, 4, 9]


def test_path_label_forms(spark):
    df = spark.createDataFrame([([28, 35],), ([],)], "p array<int>")
    assert [r[0] for r in df.select(path_label("p")).collect()] == ["[28, 35]", "[]"]


def test_partition_filter_omits_parts(spark):
    df = spark.createDataFrame([(2025, 6, 4, 13), (2025, 6, 4, 14), (None, None, None, None)],
                               "year int, month int, day int, hour int")
    assert select_partition(df, 2025, 6, 4).count() == 2
    assert select_partition(df, 2025, 6, 4, 13).count() == 1
    assert select_partition(df.where(F.col("year").isNull()), 2025).count() == 0


def test_partition_folder_names():
    assert partition_values("year=2025/month=06/day=04") == {"year": 2025, "month": 6, "day": 4}
    assert partition_values("/year=2025/month=06/day=04/hour=13/")["hour"] == 13
    with pytest.raises(ValueError):
        partition_values("results/day=04")
