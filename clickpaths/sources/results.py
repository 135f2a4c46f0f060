"""The results store: ranking runs written by the batch jobs.

A ranking run is a folder holding one or more JSON-lines part files, each line
`{"value": [pages], "count": n}`. The store is read as a frame of object lines
(object_key, line), either from a table of stored objects or from files with
`read_results_store`; the functions below turn it into runs and rankings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpaths.functions.columns import path_label
from clickpaths.schema import RANKING_LINE


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_results_store(spark: SparkSession, root: str) -> DataFrame:
    """Every text line of every object under `root`, as (object_key, line).
    The key is the file path relative to `root`; empty files give no line."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder)
    base = re.sub(_SCHEME, "", folder.toUri().toASCIIString())
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    path = F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, "")
    key = F.url_decode(F.replace(F.substring(path, len(base) + 2, 1 << 30), F.lit("+"), F.lit("%2B")))
    return text.select(key.alias("object_key"), F.col("value").alias("line"))


def ranking_lines(objects: DataFrame) -> DataFrame:
    """Non-null lines of ranking files, with their run_id.

    A ranking file is an object whose name (after the last '/') ends in
    '.json' and does not start with '.' or '_', so checksum files, _SUCCESS
    markers and CSV count files are left out. Its run_id is the key up to the
    last '/'."""
    name = F.regexp_extract("object_key", r"([^/]*)$", 1)
    is_ranking = name.endswith(".json") & ~name.startswith(".") & ~name.startswith("_")
    return objects.where(is_ranking & F.col("line").isNotNull()).select(
        F.regexp_extract("object_key", r"^(.*)/[^/]*$", 1).alias("run_id"), "line")


def list_runs(objects: DataFrame) -> DataFrame:
    """The runs that hold at least one ranking line, each once."""
    return ranking_lines(objects).select("run_id").distinct()


def load_rankings(objects: DataFrame) -> DataFrame:
    """Every ranking line of every run, all part files included, as (run_id,
    path, count); equal lines stay separate rows."""
    parsed = F.from_json("line", RANKING_LINE)
    return ranking_lines(objects).select(
        "run_id", parsed["value"].alias("path"), parsed["count"].alias("count"))


def show_rankings(rankings: DataFrame) -> DataFrame:
    """Numbers each run's lines by count descending, then path, as the viewer
    shows them, with the path as text. A run holds at most the ranking size
    per part file, so the per-run numbering is a bounded window."""
    w = Window.partitionBy("run_id").orderBy(F.col("count").desc(), F.col("path").asc())
    return rankings.select(
        "run_id", F.row_number().over(w).cast("int").alias("rank"),
        path_label("path").alias("path_label"), "count")


def write_ranking(ranking: DataFrame, results_root: str, run: str) -> str:
    """Writes (path, count) rows as JSON lines `{"value": [...], "count": n}`
    under `<results_root>/<run>`. Fails if that folder exists, so a run is
    never overwritten. Returns the folder."""
    out = f"{results_root.rstrip('/')}/{run.strip('/')}"
    cols = ranking.columns
    value = "path" if "path" in cols else "value"
    ranking.select(F.col(value).alias("value"), "count").write.mode("error").json(out)
    return out


def read_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """A ranking folder read back as (value, count), all part files."""
    return spark.read.schema(RANKING_LINE).json(folder)
