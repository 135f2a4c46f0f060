"""The distributed path operators against a plain sequential model.

Random click sets with repeated rows, timestamp ties and several resolving
clicks are resolved by Spark with very small time chunks (so histories span
many chunks and the carried counts matter) and compared with a loop over each
user's sorted clicks.
"""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpaths.operators import paths, ranking
from clickpaths.operators.sequence import click_steps, sequence_clicks

CLICK_DDL = "epochtime bigint, userid int, pageid_origin int, pageid_target int, case_status boolean"


def _key(c):
    e, _, o, t, s = c
    return (e, s, t, -1 if o is None else 0, o or 0)


def model_paths(rows):
    """(userid, path_no) -> (pages, resolved), cutting after each resolving click."""
    out = {}
    by_user = {}
    for c in rows:
        by_user.setdefault(c[1], []).append(c)
    for user, cs in by_user.items():
        cs.sort(key=_key)
        path_no, pages = 0, []
        for c in cs:
            pages.append(c[3])
            if c[4]:
                out[(user, path_no)] = (pages, True)
                path_no, pages = path_no + 1, []
        if pages:
            out[(user, path_no)] = (pages, False)
    return out


def model_steps(rows):
    out = []
    by_user = {}
    for c in rows:
        by_user.setdefault(c[1], []).append(c)
    for user, cs in by_user.items():
        cs.sort(key=_key)
        trues = 0
        for i, c in enumerate(cs, 1):
            out.append((user, i, c[0], c[3], c[4], trues))
            trues += int(c[4])
    return sorted(out)


def random_clicks(seed, n=120, users=4, pages=4, span=40):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        c = (rng.randrange(span), rng.randrange(users), rng.choice([None, 1, 2]),
             rng.randrange(pages), rng.random() < 0.25)
        rows.append(c)
        if rng.random() < 0.15:
            rows.extend([c] * rng.randrange(1, 4))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,chunk_ms", [(1, 1), (2, 3), (3, 7), (4, 1000), (5, 2)])
def test_paths_match_sequential_model(spark, seed, chunk_ms):
    rows = random_clicks(seed)
    df = spark.createDataFrame(rows, CLICK_DDL).repartition(5)
    got = paths.resolve_paths(df, chunk_ms=chunk_ms).collect()
    assert {(r.userid, r.path_no): (r.path, r.resolved) for r in got} == model_paths(rows)
    assert len(got) == len(model_paths(rows))


@pytest.mark.parametrize("seed,chunk_ms", [(11, 1), (12, 5)])
def test_steps_and_path_numbers_match_model(spark, seed, chunk_ms):
    rows = random_clicks(seed)
    df = spark.createDataFrame(rows, CLICK_DDL)
    got = paths.assign_path_numbers(df, chunk_ms=chunk_ms).collect()
    assert sorted(tuple(r) for r in got) == model_steps(rows)


@pytest.mark.parametrize("seed", [21, 22])
def test_laws(spark, seed):
    rows = random_clicks(seed, n=200)
    df = spark.createDataFrame(rows, CLICK_DDL)
    resolved = paths.resolve_paths(df, chunk_ms=2).collect()
    # Paths joined in order give back each user's pages in step order.
    by_user = {}
    for r in sorted(resolved, key=lambda r: (r.userid, r.path_no)):
        by_user.setdefault(r.userid, []).extend(r.path)
    ordered = paths.order_clicks(df, chunk_ms=2).collect()
    steps = {}
    for r in sorted(ordered, key=lambda r: (r.userid, r.step)):
        steps.setdefault(r.userid, []).append(r.pageid_target)
    assert by_user == steps
    # Lengths sum to the number of clicks; resolved paths equal resolving clicks.
    assert sum(len(r.path) for r in resolved) == len(rows)
    assert sum(r.resolved for r in resolved) == sum(1 for c in rows if c[4])
    # Frequencies sum to the number of paths.
    freq = ranking.path_frequencies(paths.path_occurrences(df, chunk_ms=2)).collect()
    assert sum(r["count"] for r in freq) == len(resolved)
    assert Counter(tuple(r.path) for r in resolved) == {tuple(r.path): r["count"] for r in freq}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 2), st.none(), st.integers(0, 2), st.booleans()),
                min_size=0, max_size=25),
       st.integers(1, 4))
def test_any_order_and_partitioning_gives_same_paths(spark, rows, parts):
    df = spark.createDataFrame(rows, CLICK_DDL).repartition(parts)
    got = paths.resolve_paths(df, chunk_ms=2).collect()
    assert {(r.userid, r.path_no): (r.path, r.resolved) for r in got} == model_paths(list(rows))


def test_sequence_collapses_copies_before_the_window(spark):
    rows = [(5, 1, None, 3, False)] * 50 + [(6, 1, None, 4, True)] * 3
    seq = sequence_clicks(spark.createDataFrame(rows, CLICK_DDL)).collect()
    assert sorted((r.copies, r.first_step, r.first_path_no) for r in seq) == [(3, 51, 0), (50, 1, 0)]


@pytest.mark.parametrize("seed,chunk_ms", [(31, 1000), (32, 7), (33, 20), (34, 1)])
def test_chunks_of_any_width_match_model(spark, seed, chunk_ms):
    rows = random_clicks(seed, n=150, users=3, span=30)
    df = spark.createDataFrame(rows, CLICK_DDL).repartition(3)
    seq = sequence_clicks(df, chunk_ms=chunk_ms)
    got = paths.expand_occurrences(paths.path_occurrences(df, sequenced=seq)).collect()
    assert {(r.userid, r.path_no): (r.path, r.resolved) for r in got} == model_paths(rows)
    steps = click_steps(seq).select("userid", "step", "epochtime", "pageid_target", "case_status",
                                    "path_no").collect()
    assert sorted(tuple(r) for r in steps) == model_steps(rows)


def test_chunks_of_a_millisecond_through_the_path_operators(spark):
    rows = random_clicks(41, n=120, users=2, span=25)
    df = spark.createDataFrame(rows, CLICK_DDL)
    got = paths.resolve_paths(df, chunk_ms=1).collect()
    assert {(r.userid, r.path_no): (r.path, r.resolved) for r in got} == model_paths(rows)
    steps = paths.assign_path_numbers(df, chunk_ms=1).collect()
    assert sorted(tuple(r) for r in steps) == model_steps(rows)


def test_a_hot_user_in_one_minute_is_spread_over_chunks(spark):
    # One user clicks 3000 times within a single minute (distinct milliseconds),
    # next to a few ordinary users.
    rng = random.Random(7)
    hot = [(1_000 + i * 7, 424242, None, rng.randrange(5), rng.random() < 0.1) for i in range(3000)]
    calm = random_clicks(8, n=60, users=3, span=50_000)
    rows = hot + calm
    df = spark.createDataFrame(rows, CLICK_DDL)
    seq = sequence_clicks(df, chunk_ms=400)
    per_chunk = seq.groupBy("userid", "chunk").count()
    assert per_chunk.agg({"count": "max"}).first()[0] <= 60
    assert per_chunk.where("userid = 424242").count() > 50
    got = paths.expand_occurrences(paths.path_occurrences(df, sequenced=seq)).collect()
    assert {(r.userid, r.path_no): (r.path, r.resolved) for r in got} == model_paths(rows)
