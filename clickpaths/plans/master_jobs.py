"""Jobs over the master click table.

Each job takes a session and the folder holding the `click_master` table, and
returns a lazy DataFrame. Jobs over the whole table resolve paths across all
days; the hourly and daily jobs make the hour or day part of the history key,
so a path that crosses the boundary is cut, as a run over one partition would
cut it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpaths.operators import metrics, paths, patterns, ranking
from clickpaths.operators.sequence import sequence_clicks
from clickpaths.plans.catalog import read_table
from clickpaths.schema import PARTITION_FIELDS
from clickpaths.sources import clicks as click_source
from clickpaths.sources import results
from clickpaths.streaming.publish import encode_clicks

MASTER = "click_master"
SANKEY_PAGE = 1
TOP = ranking.DEFAULT_TOP
DAY = (2025, 6, 4)
HOUR = 13
LEAST_SUPPORT = 0.02
# When the site changed: 2025-06-05 00:00 UTC, in epoch milliseconds.
CHANGE_TIME = 1_749_081_600_000


def master_table(spark: SparkSession, root: str) -> DataFrame:
    """The master table as stored: five text fields and the hour partition values."""
    return read_table(spark, root, MASTER)


def master_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Usable typed clicks of the whole master table."""
    typed = click_source.typed_clicks(master_table(spark, root))
    return click_source.usable_clicks(typed).select(
        "epochtime", "userid", "pageid_origin", "pageid_target", "case_status", *PARTITION_FIELDS)


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return master_clicks(spark, root).drop(*PARTITION_FIELDS)


def master_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """All paths of the whole table in compact form (see `path_occurrences`)."""
    return paths.path_occurrences(_clicks(spark, root))


def _with_empty(spark: SparkSession, root: str) -> DataFrame:
    clicks = _clicks(spark, root)
    seq = sequence_clicks(clicks)
    return paths.path_occurrences(clicks, sequenced=seq).unionByName(
        paths.trailing_empty_paths(clicks, sequenced=seq))


# Typed and ordered clicks -------------------------------------------------

def typed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the master table with its text fields typed."""
    return click_source.typed_clicks(master_table(spark, root))


def clicks_for_hour(spark: SparkSession, root: str) -> DataFrame:
    """One hour of the master table, as stored, selected by partition values."""
    year, month, day = DAY
    return click_source.select_partition(master_table(spark, root), year, month, day, HOUR)


def unusable_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Rows the path operators skip, with the failing fields flagged."""
    return click_source.unusable_clicks(master_table(spark, root))


def order_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every usable click of the table with its 1-based position in the user's history."""
    return paths.order_clicks(_clicks(spark, root))


def derive_click_origin(spark: SparkSession, root: str) -> DataFrame:
    """Every usable click with the origin its user's history implies."""
    return paths.derive_click_origin(_clicks(spark, root))


def user_histories(spark: SparkSession, root: str) -> DataFrame:
    """One row per user: all usable clicks in order, and how many there are."""
    return paths.user_histories(_clicks(spark, root))


def assign_path_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every usable click tagged with the 0-based number of the path it belongs to."""
    return paths.assign_path_numbers(_clicks(spark, root))


def encode_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with a user, turned back into keyed wire messages."""
    return encode_clicks(typed_clicks(spark, root))


# Paths ------------------------------------------------------------------------

def resolve_paths(spark: SparkSession, root: str) -> DataFrame:
    """One row per path occurrence of the whole table, with whether it resolved."""
    return paths.resolve_paths(_clicks(spark, root))


def path_records(spark: SparkSession, root: str) -> DataFrame:
    """The documented path table: start time, user, pages and length of every path."""
    return paths.path_records(_clicks(spark, root)).select("path_start", "userid", "path", "path_length")


def preview_user_paths(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable look at results: the paths of the lowest user id, in order."""
    return paths.preview_paths(_clicks(spark, root), n=1)


# Frequencies and rankings ---------------------------------------------------

def path_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct page sequence occurs as a path, over all days."""
    return ranking.path_frequencies(master_occurrences(spark, root))


def path_frequencies_with_empty(spark: SparkSession, root: str) -> DataFrame:
    """Path frequencies counting the empty path after every resolved history."""
    return ranking.path_frequencies(_with_empty(spark, root))


def resolved_path_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each page sequence occurs as a resolved path."""
    return ranking.path_frequencies(paths.path_occurrences(_clicks(spark, root), resolved_only=True))


def distinct_path_count(spark: SparkSession, root: str) -> DataFrame:
    """The exact number of different paths over the whole table."""
    return ranking.distinct_path_count(master_occurrences(spark, root))


def distinct_path_count_with_empty(spark: SparkSession, root: str) -> DataFrame:
    """The exact number of different paths, the empty path included."""
    return ranking.distinct_path_count(_with_empty(spark, root))


def approx_distinct_path_count(spark: SparkSession, root: str) -> DataFrame:
    """A cheap estimate of the number of different paths (HyperLogLog)."""
    return ranking.approx_distinct_path_count(master_occurrences(spark, root))


def ranked_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most frequent paths, numbered and shown as text."""
    return ranking.ranked_labels(ranking.top_paths(path_frequencies(spark, root), TOP))


def ranked_top_paths_with_empty(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most frequent paths, the empty path of resolved histories included."""
    return ranking.ranked_labels(ranking.top_paths(path_frequencies_with_empty(spark, root), TOP))


def paths_ending_at_page(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct path that ends at page 1, with its count."""
    return ranking.paths_ending_at(path_frequencies(spark, root), SANKEY_PAGE)


def shortest_resolved_paths(spark: SparkSession, root: str) -> DataFrame:
    """The shortest ways to success: from each first page to each resolving page,
    and how much longer customers' paths between them are on average."""
    return ranking.shortest_paths(resolved_path_frequencies(spark, root))


def sankey_edges_complete(spark: SparkSession, root: str) -> DataFrame:
    """Sankey edges into page 1 from every distinct path."""
    return ranking.sankey_edges(path_frequencies(spark, root), SANKEY_PAGE)


def sankey_edges_top1000(spark: SparkSession, root: str) -> DataFrame:
    """Sankey edges into page 1 from the 1000 most frequent paths only."""
    return ranking.sankey_edges(ranking.top_paths(path_frequencies(spark, root), TOP), SANKEY_PAGE)


def frequent_page_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The page patterns that at least 2 % of all resolved paths share."""
    return patterns.frequent_patterns(resolved_path_frequencies(spark, root), LEAST_SUPPORT)


# Statistics ---------------------------------------------------------------------

def path_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many paths have each length, and their share of all paths."""
    return metrics.path_length_distribution(paths.path_summaries(_clicks(spark, root)))


def flag_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Per path, how many times the user doubled back (A, B, A)."""
    return metrics.flag_turnarounds(paths.expand_occurrences(paths.path_summaries(_clicks(spark, root))))


def turnaround_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per page: visits, turnarounds at the page, and their ratio."""
    return metrics.turnaround_rates(sequence_clicks(_clicks(spark, root)))


def unexpected_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Pages where customers turn back significantly more often than on the whole site."""
    return metrics.unexpected_turnarounds(sequence_clicks(_clicks(spark, root)))


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per page: cases it resolves, customers who give up there, clicks still needed."""
    return metrics.page_outcomes(sequence_clicks(_clicks(spark, root)))


def site_change_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers resolve more cases, in fewer pages, after a change of the site."""
    return metrics.compare_change(paths.path_summaries(_clicks(spark, root)), CHANGE_TIME)


def resolution_curves(spark: SparkSession, root: str) -> DataFrame:
    """How quickly customers reach a resolution from each entry page."""
    return metrics.resolution_curves(paths.path_summaries(_clicks(spark, root)))


def mean_path_length(spark: SparkSession, root: str) -> DataFrame:
    """The average length of resolved paths."""
    return metrics.mean_path_length(paths.path_summaries(_clicks(spark, root)))


def path_length_variance(spark: SparkSession, root: str) -> DataFrame:
    """The population variance of resolved path lengths."""
    return metrics.path_length_variance(paths.path_summaries(_clicks(spark, root)))


# Per-partition runs -------------------------------------------------------

def _partitioned_occurrences(table: DataFrame, keys: list[str]) -> DataFrame:
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    clicks = click_source.usable_clicks(click_source.typed_clicks(table)).where(known)
    return paths.path_occurrences(clicks.select(*keys, "epochtime", "userid", "pageid_origin",
                                                "pageid_target", "case_status"),
                                  group_cols=[*keys, "userid"])


def daily_path_summary(spark: SparkSession, root: str) -> DataFrame:
    """The figures of a daily run, for every day of the table."""
    return metrics.daily_summary(_partitioned_occurrences(master_table(spark, root), ["year", "month", "day"]))


def partition_rankings(table: DataFrame, keys: list[str], k: int = TOP) -> DataFrame:
    """The top k paths of every partition of `table` named by `keys`, each resolved
    alone. The per-partition cut is a row_number filter, which Spark plans with
    a group limit ahead of the shuffle, so no partition sends more than k rows
    per task to the final ranking."""
    occ = _partitioned_occurrences(table, keys)
    freq = occ.groupBy(*keys, "path").agg(F.sum("occurrences").cast("bigint").alias("count"))
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col("path").asc())
    return freq.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        *keys, F.col("path").alias("value"), "count")


def hourly_path_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The top 1000 paths of every hour partition, each hour resolved alone."""
    return partition_rankings(master_table(spark, root), list(PARTITION_FIELDS))


def daily_path_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The daily ranking job run for every day of the table in one pass: the
    top 1000 paths of each day, each day resolved alone."""
    return partition_rankings(master_table(spark, root), ["year", "month", "day"])


def partition_ranking(table: DataFrame, values: dict[str, int], k: int = TOP) -> DataFrame:
    """The k most frequent paths of the rows with the given partition values
    (a month, day or hour), as (value, count) ranking lines."""
    rows = click_source.select_partition(table, **values)
    clicks = click_source.usable_clicks(click_source.typed_clicks(rows)).select(
        "epochtime", "userid", "pageid_origin", "pageid_target", "case_status")
    top = ranking.top_paths(ranking.path_frequencies(paths.path_occurrences(clicks)), k)
    return top.select(F.col("path").alias("value"), "count")


def rank_partition(table: DataFrame, partition_dir: str, results_root: str, k: int = TOP) -> str:
    """The ranking job: ranks the partition named by `partition_dir` (such as
    "year=2025/month=06/day=04") and writes its top k paths as JSON lines under
    `<results_root>/<partition_dir>`. The table is read from its root with
    partition filters, so only committed files of that partition are read.
    Fails if the output folder exists. Returns the folder."""
    top = partition_ranking(table, click_source.partition_values(partition_dir), k)
    return results.write_ranking(top, results_root, partition_dir)
