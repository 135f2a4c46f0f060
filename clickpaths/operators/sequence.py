"""Putting each user's clicks in order without sending a user to one task.

Every path operator needs, for each click, its position in the user's history
and the number of resolving clicks before it. A plain window partitioned by
user computes both, but puts all of a user's clicks in one task; one monitoring
bot can hold a large share of all clicks. This module computes the same
numbers in three steps that never gather a whole user:

1. Exact copies of a click (redelivered messages) collapse into one row with a
   `copies` count. The grouping has a map-side partial aggregate, so even a
   very large group of copies is combined before it is shuffled.
2. Each user's timeline is cut into chunks of `chunk_ms` milliseconds. A window
   partitioned by (user, chunk) gives each click the clicks and resolving clicks
   before it within its chunk, and its neighbours. After step 1 a millisecond
   holds at most one row per (flag, target, origin) combination, so no chunk is
   unbounded.
3. A table with one row per (user, chunk), of a few numbers and pages each,
   carries the totals of earlier chunks: a window per user over its chunks, at
   most one per chunk of time, so it does not grow with the number of clicks. It
   is joined back on (user, chunk), where the clicks already lie.

The order within a user is epochtime, then the optional `seq` tie-breaker, then
case_status (false first), pageid_target and pageid_origin (nulls first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpaths.config import shuffle_small_parts

# Width of the time chunks that split one user's history across tasks. A
# minute keeps even a user with a third of all clicks to small tasks, while the
# table of chunks has far fewer rows than there are clicks where users are busy.
DEFAULT_CHUNK_MS = 60_000

# Upper bound on rows generated from one array when copies are expanded; larger
# groups are expanded in blocks so no single array holds them all.
EXPAND_BLOCK = 4096

CLICK_TAIL = ["case_status", "pageid_target", "pageid_origin"]


def click_order(clicks: DataFrame) -> list[str]:
    """The columns that order one user's clicks."""
    head = ["epochtime", "seq"] if "seq" in clicks.columns else ["epochtime"]
    return head + CLICK_TAIL


def _ordering(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def sequence_clicks(clicks: DataFrame, group_cols: Sequence[str] = ("userid",),
                    chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """One row per distinct click, with its place in the group's history.

    `clicks` must be usable clicks (userid, epochtime, pageid_target and
    case_status non-null). `group_cols` name one history, usually the user; a
    job that resolves each hour alone passes the hour columns too.

    Columns: the group columns, the ordering columns, `copies` (how many equal
    clicks the row stands for), `first_step` (1-based position of its first
    copy), `first_path_no` (resolving clicks before its first copy),
    `prev_target` and `prev_status` (the click before its first copy; null at
    the start of a history), `next_target` (the click after its last copy; null at
    the end), `resolving_clicks` (those of the whole history) and `chunk`.
    What a query does not read is not computed.
    """
    shuffle_small_parts(clicks.sparkSession)
    group_cols = list(group_cols)
    order = click_order(clicks)
    part = group_cols + ["chunk"]

    collapsed = clicks.groupBy(*group_cols, *order).agg(F.count(F.lit(1)).alias("copies"))
    # Chunk is declared non-null (epochtime always is here), so the join below infers no
    # extra filter and both uses of `chunked` share one shuffle.
    chunk = F.floor(F.col("epochtime") / F.lit(chunk_ms)).cast("bigint")
    chunked = collapsed.withColumn("chunk", F.coalesce(chunk, F.lit(0).cast("bigint")))
    # A resolving click with several copies resolves once per copy.
    true_copies = F.when(F.col("case_status"), F.col("copies")).otherwise(F.lit(0))

    in_chunk = Window.partitionBy(*part).orderBy(*_ordering(order))
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.select(
        "*",
        F.coalesce(F.sum("copies").over(before), F.lit(0)).alias("clicks_before"),
        F.coalesce(F.sum(true_copies).over(before), F.lit(0)).alias("trues_before"),
        F.lag("pageid_target").over(in_chunk).alias("lag_target"),
        F.lag("case_status").over(in_chunk).alias("lag_status"),
        F.lead("pageid_target").over(in_chunk).alias("lead_target"),
    )

    # Totals per chunk. They are summed up from the clicks as they lie, so only the
    # running counts above need the clicks sorted.
    chunks = chunked.groupBy(*part).agg(
        F.sum("copies").alias("chunk_clicks"),
        F.sum(true_copies).alias("chunk_trues"),
        F.max_by("pageid_target", F.struct(*order)).alias("last_target"),
        F.max_by("case_status", F.struct(*order)).alias("last_status"),
        F.min_by("pageid_target", F.struct(*order)).alias("first_target"),
    )
    across = Window.partitionBy(*group_cols).orderBy("chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(
        *part,
        F.coalesce(F.sum("chunk_clicks").over(earlier), F.lit(0)).alias("carry_clicks"),
        F.coalesce(F.sum("chunk_trues").over(earlier), F.lit(0)).alias("carry_trues"),
        F.lag("last_target").over(across).alias("carry_target"),
        F.lag("last_status").over(across).alias("carry_status"),
        F.lead("first_target").over(across).alias("following_target"),
        F.sum("chunk_trues").over(Window.partitionBy(*group_cols)).alias("resolving_clicks"),
    )
    return local.join(carry, part).select(
        *group_cols,
        *order,
        "copies",
        (F.col("carry_clicks") + F.col("clicks_before") + 1).cast("bigint").alias("first_step"),
        (F.col("carry_trues") + F.col("trues_before")).cast("bigint").alias("first_path_no"),
        F.coalesce("lag_target", "carry_target").alias("prev_target"),
        F.coalesce("lag_status", "carry_status").alias("prev_status"),
        F.coalesce("lead_target", "following_target").alias("next_target"),
        "resolving_clicks",
        "chunk",
    )


def expand(df: DataFrame, count: str | Column, name: str = "copy") -> DataFrame:
    """Repeats each row `count` times, numbering the repeats 0, 1, ... in `name`.

    Large counts are expanded in blocks of `EXPAND_BLOCK`, so no single array
    holds all repeats of a row.
    """
    count = F.col(count) if isinstance(count, str) else count
    blocks = df.withColumn("_n", count.cast("bigint")).where(F.col("_n") > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / EXPAND_BLOCK).cast("bigint")))
    )
    start = F.col("_block") * EXPAND_BLOCK
    end = F.least(start + EXPAND_BLOCK, F.col("_n")) - 1
    return blocks.withColumn(name, F.explode(F.sequence(start, end))).drop("_n", "_block")


def click_steps(sequenced: DataFrame, group_cols: Sequence[str] = ("userid",)) -> DataFrame:
    """One row per click (copies expanded), with `step` (1-based position in
    the history), `path_no` (resolving clicks at earlier steps) and the target
    and flag of the click before it (`prev_target`, `prev_status`)."""
    rows = expand(sequenced, "copies")
    later_copy = F.col("copy") > 0
    return rows.select(
        *group_cols,
        *[c for c in sequenced.columns if c in ("epochtime", "seq", *CLICK_TAIL)],
        (F.col("first_step") + F.col("copy")).alias("step"),
        (F.col("first_path_no") + F.when(F.col("case_status"), F.col("copy")).otherwise(F.lit(0))).alias("path_no"),
        F.when(later_copy, F.col("pageid_target")).otherwise(F.col("prev_target")).alias("prev_target"),
        F.when(later_copy, F.col("case_status")).otherwise(F.col("prev_status")).alias("prev_status"),
    )
