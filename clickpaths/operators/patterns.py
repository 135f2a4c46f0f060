"""Page patterns that many paths share although the whole paths differ.

A pattern is a sequence of pages; a path contains it if those pages occur in it in
that order, with other pages in between or not. Patterns grow page by page. For each
pattern only what is left of a path behind it matters, so paths with the same rest
are one row with a count, and the rows shrink as the patterns grow. A pattern that is
too rare is never extended, since all longer ones are rarer still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.config import new_work_dir


def extended(rests: DataFrame) -> DataFrame:
    """Each pattern with one more page, for every page in the rest of a path, and what
    is left behind the first place where that page occurs."""
    found = rests.select("pattern", "rest", "paths", F.explode(F.array_distinct("rest")).alias("page"))
    place = F.array_position("rest", F.col("page")).cast("int")
    left = F.slice("rest", place + 1, F.greatest(F.size("rest") - place, F.lit(0)))
    return found.select(F.concat("pattern", F.array("page")).alias("pattern"), left.alias("rest"), "paths")


def frequent_patterns(frequencies: DataFrame, least_support: float = 0.02) -> DataFrame:
    """`pattern`, `paths` and `support` of every pattern that at least `least_support` of
    all paths contain, of whatever length. Takes (path, count); each path counts once for
    a pattern, however often it contains it. Without paths there are no patterns.

    There is one round for each length of pattern. A round writes its rows to the shared
    folder, so none is computed twice and a lost executor costs one round at most."""
    spark = frequencies.sparkSession
    folder = new_work_dir(spark, "patterns")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    start = written(frequencies.where(F.size("path") > 0).select("path", F.col("count").alias("paths")), "paths")
    total = start.agg(F.sum("paths")).first()[0] or 0
    support = F.col("paths") / F.lit(max(total, 1))
    enough = lambda counts: counts.agg(F.sum("paths").alias("paths")).where(support >= least_support)

    # Rare pages stand in no frequent pattern, and without them more paths are alike.
    pages = enough(start.select(F.explode(F.array_distinct("path")).alias("page"), "paths").groupBy("page"))
    # At most one page for each `least_support` of the mean number of different pages in a path.
    common = F.array(*(F.lit(row.page) for row in pages.collect())).cast("array<int>")
    rests = start.select(F.array().cast("array<int>").alias("pattern"),
                         F.filter("path", lambda page: F.array_contains(common, page)).alias("rest"), "paths")
    result, length = spark.createDataFrame([], "pattern array<int>, paths bigint"), 0
    while True:
        length += 1
        rests = written(extended(rests.groupBy("pattern", "rest").agg(F.sum("paths").alias("paths"))), f"rests-{length}")
        frequent = written(enough(rests.groupBy("pattern")), f"patterns-{length}")
        if frequent.isEmpty():
            return result.withColumn("support", support)
        result = result.unionByName(frequent)
        rests = rests.where(F.size("rest") > 0).join(frequent.select("pattern"), "pattern", "left_semi")
