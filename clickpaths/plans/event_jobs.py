"""Path analytics over a generic event log.

The event log stands in for clicks (see `clickpaths.sources.events`): the same
path operators run on it, ordered by event time and then event id. Each job
takes a session and the folder holding the `events` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpaths.operators import metrics, paths, ranking
from clickpaths.operators.sequence import sequence_clicks
from clickpaths.plans.catalog import read_table
from clickpaths.sources.events import events_as_clicks

SANKEY_PAGE = 1


def event_clicks(spark: SparkSession, root: str) -> DataFrame:
    return events_as_clicks(read_table(spark, root, "events"))


def event_occurrences(spark: SparkSession, root: str) -> DataFrame:
    return paths.path_occurrences(event_clicks(spark, root))


def events_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most frequent paths of the event log, numbered, as text."""
    top = ranking.top_paths(ranking.path_frequencies(event_occurrences(spark, root)))
    return ranking.ranked_labels(top).select("path_label", "rank", "count")


def events_top_paths_with_empty(spark: SparkSession, root: str) -> DataFrame:
    """The ranking with an empty path for every user whose last path
    resolved, as some reports count paths."""
    clicks = event_clicks(spark, root)
    seq = sequence_clicks(clicks)
    occ = paths.path_occurrences(clicks, sequenced=seq).unionByName(
        paths.trailing_empty_paths(clicks, sequenced=seq))
    top = ranking.top_paths(ranking.path_frequencies(occ))
    return ranking.ranked_labels(top).select("path_label", "rank", "count")


def events_distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """The exact number of different paths in the event log."""
    return ranking.distinct_path_count(event_occurrences(spark, root))


def events_path_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Number, mean length and population variance of resolved paths."""
    return metrics.path_length_stats(paths.path_summaries(event_clicks(spark, root)))


def events_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Every A, B, A turnaround within a path of the event log."""
    return metrics.turnarounds(sequence_clicks(event_clicks(spark, root)))


def events_sankey_edges(spark: SparkSession, root: str) -> DataFrame:
    """Sankey edges into page 1 from all distinct paths of the event log."""
    return ranking.sankey_edges(ranking.path_frequencies(event_occurrences(spark, root)), SANKEY_PAGE)


def events_path_records(spark: SparkSession, root: str) -> DataFrame:
    """The documented path table for the event log."""
    rec = paths.expand_occurrences(event_occurrences(spark, root))
    return rec.select("path_start", "userid", "path", "path_length", "resolved")
