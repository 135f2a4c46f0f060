"""Path operators: cutting each user's clicks into paths.

A path is a user's consecutive target pages up to and including a click that
resolved the case. Pages after the user's last resolving click form one
unfinished path. There is no inactivity timeout.

All operators take usable clicks (see `clickpaths.sources.clicks`) and build on
`sequence_clicks`, which orders each history without gathering a user in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpaths.operators.sequence import (
    DEFAULT_CHUNK_MS,
    click_steps,
    expand,
    sequence_clicks,
)


def order_clicks(clicks: DataFrame,
                 chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Numbers each user's clicks in time order: the five typed fields and a
    1-based `step`. Equal clicks take consecutive steps."""
    steps = click_steps(sequence_clicks(clicks, chunk_ms=chunk_ms))
    return steps.select(
        "epochtime", "userid", "pageid_origin", "pageid_target", "case_status",
        F.col("step").cast("int").alias("step"),
    )


def assign_path_numbers(clicks: DataFrame,
                        chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Tags each click with the 0-based number of its path within its user: the
    number of the user's resolving clicks at earlier steps. A resolving click
    belongs to the path it ends."""
    steps = click_steps(sequence_clicks(clicks, chunk_ms=chunk_ms))
    return steps.select(
        "userid", F.col("step").cast("int").alias("step"), "epochtime", "pageid_target",
        "case_status", F.col("path_no").cast("bigint").alias("path_no"),
    )


def derive_click_origin(clicks: DataFrame,
                        chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The origin implied by the history: the previous click's target, unless
    that click resolved the case (then a new path starts with no origin). The
    stored origin is ignored; logs without an origin field get one this way."""
    steps = click_steps(sequence_clicks(clicks, chunk_ms=chunk_ms))
    return steps.select(
        "userid", F.col("step").cast("int").alias("step"), "pageid_target", "case_status",
        F.when(~F.col("prev_status"), F.col("prev_target")).alias("derived_origin"),
    )


def user_histories(clicks: DataFrame,
                   chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """One row per user with all of the user's clicks in order, as an array of
    (epochtime, pageid_origin, pageid_target, case_status), and its length.

    The array of the most active user holds that user's whole history; it is
    assembled from per-chunk pieces, but the result row itself is as large as
    the history.
    """
    seq = sequence_clicks(clicks, chunk_ms=chunk_ms)
    entry = F.struct(
        F.col("epochtime"), F.col("pageid_origin"), F.col("pageid_target"), F.col("case_status"),
    )
    hist = seq.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct(F.col("first_step").alias("k"), F.col("copies").alias("n"),
                                             entry.alias("c")))).alias("parts")
    )
    clicks_arr = F.flatten(F.transform("parts", lambda p: F.array_repeat(p["c"], p["n"].cast("int"))))
    return hist.select("userid", clicks_arr.alias("clicks")).withColumn(
        "n_clicks", F.size("clicks").cast("int"))


def turned_back() -> Column:
    """Whether the user turned back at a distinct click: the pages before and after it
    in its path are equal and differ from its own. Copies of a click follow each other,
    so several of them are no turnaround."""
    return F.coalesce((F.col("copies") == 1) & ~F.col("prev_status") & ~F.col("case_status")
                      & (F.col("prev_target") == F.col("next_target")) & (F.col("prev_target") != F.col("pageid_target")), F.lit(False))


def path_pieces(sequenced: DataFrame) -> DataFrame:
    """The distinct clicks with what each adds to the paths: a path number, how many
    clicks `n`, and `run`, true when these are one-page paths of their own."""
    def piece(path_no, n, run):
        return F.struct(path_no.alias("path_no"), n.cast("bigint").alias("n"), F.lit(run).alias("run"))

    status = F.col("case_status")
    # A resolving click ends its path once; its further copies are new paths.
    own = piece(F.col("first_path_no"), F.when(status, F.lit(1)).otherwise(F.col("copies")), False)
    run = piece(F.col("first_path_no") + 1, F.col("copies") - 1, True)
    return sequenced.select("*", F.inline(F.when(status & (F.col("copies") > 1), F.array(own, run)).otherwise(F.array(own))))


def path_summaries(clicks: DataFrame, group_cols: Sequence[str] = ("userid",),
                   chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Figures of every path, without its pages: the group columns, path_no, resolved,
    path_length, `entry_page`, `path_start` and `path_end` (times of its first and last
    click), `turnarounds` and `occurrences`, as in `path_occurrences`.

    All are sums or extremes, so a path of any length takes one small row, and tasks
    add up their clicks before the shuffle."""
    group_cols = list(group_cols)
    pieces = path_pieces(sequence_clicks(clicks, group_cols, chunk_ms))
    summed = pieces.groupBy(*group_cols, "path_no").agg(
        F.sum("n").alias("n"), F.bool_or("case_status").alias("resolved"), F.bool_or("run").alias("run"),
        F.min_by("pageid_target", "first_step").alias("entry_page"),
        F.min("epochtime").alias("path_start"), F.max("epochtime").alias("path_end"),
        F.count_if(turned_back()).alias("turnarounds"))
    one = F.lit(1).cast("bigint")
    return summed.select(
        *group_cols, "path_no", "resolved", "entry_page", "path_start", "path_end", "turnarounds",
        F.when(F.col("run"), one).otherwise(F.col("n")).alias("path_length"),
        F.when(F.col("run"), F.col("n")).otherwise(one).alias("occurrences"))


def path_occurrences(clicks: DataFrame, group_cols: Sequence[str] = ("userid",),
                     chunk_ms: int = DEFAULT_CHUNK_MS,
                     sequenced: DataFrame | None = None, resolved_only: bool = False) -> DataFrame:
    """Paths in compact form: one row per path, except that a run of equal
    one-page paths made by copies of one resolving click is one row.

    Columns: the group columns, path_no (of the first path the row stands
    for), path, resolved, path_start, path_length, and `occurrences`, the
    number of consecutive paths (path_no, path_no + 1, ...) the row stands for.
    Counting operators sum `occurrences` and never expand the runs.

    Every distinct click adds one piece to the path it falls in; a resolving
    click with n copies also adds a run piece for the n - 1 one-page paths
    after it, under the next path number, which no other click uses. One
    grouping by (history, path_no) then builds every path; its map-side
    partial collect merges the pieces of each task before the shuffle. With
    `resolved_only` the clicks after a history's last resolving click are dropped
    before that.
    """
    group_cols = list(group_cols)
    seq = sequenced if sequenced is not None else sequence_clicks(clicks, group_cols, chunk_ms)
    if resolved_only:
        seq = seq.where(F.col("first_path_no") < F.col("resolving_clicks"))
    step, page = F.col("first_step").alias("k"), F.col("pageid_target").alias("t")
    built = path_pieces(seq).groupBy(*group_cols, "path_no").agg(
        F.sort_array(F.collect_list(F.struct(step, page, "n"))).alias("cs"),
        F.bool_or("case_status").alias("resolved"), F.min("epochtime").alias("path_start"), F.bool_or("run").alias("run"))

    first = F.element_at("cs", 1)
    path = F.when(F.col("run"), F.array(first["t"])).otherwise(
        F.flatten(F.transform("cs", lambda c: F.array_repeat(c["t"], c["n"].cast("int")))))
    return built.select(
        *group_cols, "path_no", path.alias("path"), "resolved", "path_start",
        F.when(F.col("run"), first["n"]).otherwise(F.lit(1).cast("bigint")).alias("occurrences"),
    ).withColumn("path_length", F.size("path").cast("int"))


def trailing_empty_paths(clicks: DataFrame, group_cols: Sequence[str] = ("userid",),
                         chunk_ms: int = DEFAULT_CHUNK_MS,
                         sequenced: DataFrame | None = None) -> DataFrame:
    """The empty path that some reports count after a history whose last
    click resolved: one row per such group, with the path_no it would take
    (the number of resolving clicks)."""
    group_cols = list(group_cols)
    seq = sequenced if sequenced is not None else sequence_clicks(clicks, group_cols, chunk_ms)
    last = seq.groupBy(*group_cols).agg(
        F.max_by(F.struct("case_status", (F.col("first_path_no") + F.col("copies")).alias("n")),
                 F.col("first_step")).alias("last"))
    return last.where(F.col("last.case_status")).select(
        *group_cols, F.col("last.n").cast("bigint").alias("path_no"),
        F.array().cast("array<int>").alias("path"), F.lit(False).alias("resolved"),
        F.lit(None).cast("bigint").alias("path_start"), F.lit(1).cast("bigint").alias("occurrences"),
        F.lit(0).alias("path_length"),
    )


def expand_occurrences(occ: DataFrame) -> DataFrame:
    """One row per path: runs of equal single-click paths are spelled out."""
    rows = expand(occ, "occurrences", "_k")
    return rows.withColumn("path_no", F.col("path_no") + F.col("_k")).drop("_k", "occurrences")


def resolve_paths(clicks: DataFrame, keep_empty: bool = False, resolved_only: bool = False,
                  chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """One row per path occurrence: userid, path_no, path and resolved.

    `keep_empty` adds an empty path after every history whose last click
    resolved, as some reports count; `resolved_only` drops unfinished paths.
    """
    seq = sequence_clicks(clicks, chunk_ms=chunk_ms)
    occ = path_occurrences(clicks, sequenced=seq, resolved_only=resolved_only)
    if keep_empty and not resolved_only:
        occ = occ.unionByName(trailing_empty_paths(clicks, sequenced=seq))
    return expand_occurrences(occ).select("userid", "path_no", "path", "resolved")


def path_records(clicks: DataFrame,
                 chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The documented path table: start time (epoch ms of the first click),
    user, pages and number of pages of each path, and whether it resolved."""
    occ = expand_occurrences(path_occurrences(clicks, chunk_ms=chunk_ms))
    return occ.select("path_start", "userid", "path", "path_length", "resolved", "path_no")


def preview_paths(clicks: DataFrame, n: int = 1,
                  chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """A repeatable look at results: the paths of the `n` smallest user ids, as
    one array of paths per user in path order."""
    users = clicks.select("userid").distinct().orderBy("userid").limit(n)
    chosen = clicks.join(F.broadcast(users), "userid", "left_semi")
    occ = expand_occurrences(path_occurrences(chosen, chunk_ms=chunk_ms))
    grouped = occ.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("path_no", "path"))).alias("ps"))
    return grouped.select("userid", F.transform("ps", lambda p: p["path"]).alias("paths"))
