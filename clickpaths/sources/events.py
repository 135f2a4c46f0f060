"""Stand-in clicks built from a generic event log.

An event log with (event_id, ts, user_id, event_type, props) can feed the path
operators: the event time becomes the click time, the integer field `k` of the
properties picks one of `pages` pages, and a purchase plays the part of a
resolving click. The event id orders events of one user that share a
millisecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.functions.columns import epoch_millis_of_ntz


def events_as_clicks(events: DataFrame, pages: int = 20, resolving_event: str = "purchase") -> DataFrame:
    """Usable clicks (with a `seq` tie-breaker) from an event log.

    Events whose time, user or page field is missing are skipped; there is no
    origin field, so pageid_origin is null.
    """
    ts = F.col("ts")
    if dict(events.dtypes).get("ts") == "timestamp_ntz":
        epoch = epoch_millis_of_ntz(ts)
    else:
        epoch = F.unix_millis(ts)
    clicks = events.select(
        F.col("event_id").cast("bigint").alias("seq"),
        epoch.alias("epochtime"),
        F.col("user_id").try_cast("int").alias("userid"),
        F.lit(None).cast("int").alias("pageid_origin"),
        (F.get_json_object("props", "$.k").try_cast("int") % F.lit(pages)).alias("pageid_target"),
        F.coalesce(F.col("event_type") == F.lit(resolving_event), F.lit(False)).alias("case_status"),
    )
    return clicks.where(
        F.col("epochtime").isNotNull() & F.col("userid").isNotNull() & F.col("pageid_target").isNotNull()
    )
