"""Counting and ranking paths, and deriving Sankey edges from a ranking.

Frequencies count path occurrences, not users. Paths are compared as whole
arrays; the grouping runs a map-side partial count first, so a very common
path is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpaths.functions.columns import last_element, path_label, without_last

DEFAULT_TOP = 1000


def path_frequencies(occurrences: DataFrame) -> DataFrame:
    """(path, count): how many path occurrences have each page sequence.

    Takes the compact output of `path_occurrences` (or any frame with `path`
    and, optionally, an `occurrences` weight)."""
    weight = F.col("occurrences") if "occurrences" in occurrences.columns else F.lit(1)
    return occurrences.groupBy("path").agg(F.sum(weight).cast("bigint").alias("count"))


def distinct_path_count(occurrences: DataFrame) -> DataFrame:
    """One row: the exact number of different page sequences (0 when none)."""
    return occurrences.agg(F.count_distinct("path").cast("bigint").alias("distinct_paths"))


def approx_distinct_path_count(occurrences: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row: a HyperLogLog estimate of the number of different paths.

    A path is hashed through its text form, so equal page sequences hash alike
    whatever order they arrived in."""
    return occurrences.agg(
        F.approx_count_distinct(path_label("path"), rsd).cast("bigint").alias("approx_distinct_paths"))


def top_paths(frequencies: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The k most frequent paths: count descending, then path ascending
    (element by element, a prefix first). Planned as a per-partition top-k and
    one merge of at most k rows per partition."""
    return frequencies.orderBy(F.col("count").desc(), F.col("path").asc()).limit(k)


def with_rank(top: DataFrame) -> DataFrame:
    """Numbers rows 1, 2, ... by count descending then path; equal counts get
    different ranks. Apply to a bounded frame such as the output of
    `top_paths`: the numbering runs in one partition."""
    w = Window.orderBy(F.col("count").desc(), F.col("path").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def ranked_labels(top: DataFrame) -> DataFrame:
    """A numbered ranking with paths shown as text: rank, path_label, count."""
    return with_rank(top).select("rank", path_label("path").alias("path_label"), "count")


def paths_ending_at(frequencies: DataFrame, page: int) -> DataFrame:
    """Paths whose last page is `page`; paths that only pass through it are
    left out, as is the empty path."""
    return frequencies.where(last_element("path") == F.lit(page))


def shortest_paths(frequencies: DataFrame) -> DataFrame:
    """For each first and last page, the paths between them with the fewest
    pages, all ties kept, beside the number and mean length of all such paths.

    Takes non-empty paths. Each pair of pages is summed up on its own and joined
    back, so no task has to hold all paths of a common pair."""
    ends = ["start_page", "resolving_page"]
    found = frequencies.select(
        F.element_at("path", 1).alias("start_page"), last_element("path").alias("resolving_page"), "path",
        F.size("path").cast("int").alias("path_length"), "count")
    pairs = found.groupBy(*ends).agg(
        F.min("path_length").alias("path_length"), F.sum("count").alias("group_paths"),
        (F.sum(F.col("count").cast("double") * F.col("path_length")) / F.sum("count")).alias("mean_length"))
    return found.join(pairs, [*ends, "path_length"]).select(
        *ends, "path", "path_length", "count", "group_paths", "mean_length")


def sankey_edges(frequencies: DataFrame, page: int) -> DataFrame:
    """Sankey edges into `page` from a frequency table or ranking.

    One edge per path ending at `page`: the source is the whole prefix as text
    ("self" for the one-page path), the target the page as text, the weight the
    count. It is not a page-to-page transition graph."""
    kept = paths_ending_at(frequencies, page)
    extra = [c for c in ("run_id",) if c in kept.columns]
    source = F.when(F.size("path") == 1, F.lit("self")).otherwise(path_label(without_last("path")))
    return kept.select(
        *extra, source.alias("source"), F.lit(str(page)).alias("target"),
        F.col("count").cast("bigint").alias("weight"),
    )
