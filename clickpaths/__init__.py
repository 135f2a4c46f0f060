"""Clickstream path analytics on Apache Spark.

Clicks are ingested into an hour-partitioned master table, each user's clicks
are cut into paths that end when the user's case is resolved, and the paths
are counted, ranked and turned into Sankey edges and statistics. Every
operator is a DataFrame function built from Spark expressions.
"""
