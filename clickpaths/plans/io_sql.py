"""DuckDB statements that state what the message, click-file, export and
results-store jobs return. They read views named after the tables."""

from clickpaths.plans.master_sql import HOURLY_PATH_RANKINGS_SQL, INTEGER_SQL, edges_sql, label, paths_cte, top_sql, typed_sql
from clickpaths.sources.messages import MAX_EPOCH_MS, MIN_EPOCH_MS

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_FIELDS = ["epochtime", "userid", "pageid_origin", "pageid_target", "case_status"]


def _decoded_fields(text: str) -> str:
    """The five click fields of a JSON object held in `text` (stripped)."""
    ok = f"(CASE WHEN json_valid({text}) THEN json_type({text}) END) = 'OBJECT'"
    return ",\n       ".join(
        f"CASE WHEN {ok} THEN json_extract_string({text}, '$.{f}') END AS {f}" for f in _FIELDS)


_MESSAGES = f"""(
  SELECT "partition", "offset", "timestamp", {_decoded_fields('s')}
  FROM (SELECT *, {_STRIP.format(c='decode(value)')} AS s FROM click_messages)
)"""


def _json_lines(prefix: str | None) -> str:
    cond = f"AND starts_with(file_name, 'clickstreams-{prefix}')" if prefix else ""
    return f"""(
  SELECT file_name, line_no, {_decoded_fields('s')}
  FROM (SELECT *, {_STRIP.format(c='line')} AS s FROM click_json_lines)
  WHERE s <> '' {cond}
)"""


def _as_master(rel: str, with_time_parts: bool) -> str:
    """A relation with the master table's nine columns."""
    fields = ", ".join(_FIELDS)
    if with_time_parts:
        e = INTEGER_SQL.format(c='epochtime', t='BIGINT')
        ts = f"(CASE WHEN {e} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} THEN epoch_ms({e}) END)"
        parts = (f"year({ts})::INTEGER AS year, month({ts})::INTEGER AS month, "
                 f"day({ts})::INTEGER AS day, hour({ts})::INTEGER AS hour")
    else:
        parts = "NULL::INTEGER AS year, NULL::INTEGER AS month, NULL::INTEGER AS day, NULL::INTEGER AS hour"
    return f"(SELECT {fields}, {parts} FROM {rel})"


_TOP_LINES = "\nSELECT path AS value, count FROM freq ORDER BY count DESC, path LIMIT 1000"

DECODE_CLICK_MESSAGES_SQL = f"""
SELECT "partition", "offset", {", ".join(_FIELDS)} FROM {_MESSAGES}"""

LATE_CLICK_HOURS_SQL = f"""
WITH t AS (
  SELECT {INTEGER_SQL.format(c='epochtime', t='BIGINT')} AS e, timezone('UTC', "timestamp") AS ts FROM {_MESSAGES}
),
h AS (SELECT e - (((e % 3600000) + 3600000) % 3600000) AS hour_ms, ts FROM t
      WHERE e BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS - 3600000})
SELECT epoch_ms(hour_ms) AS hour_start, count(*)::BIGINT AS late_messages, max(ts) AS last_arrival
FROM h WHERE ts >= epoch_ms(hour_ms + 3600000) GROUP BY hour_ms"""

INGEST_CLICK_STREAM_SQL = "SELECT * FROM " + _as_master(_MESSAGES, True)

STREAM_DAY_RANKING_SQL = paths_cte(
    source="(SELECT * FROM " + _as_master(_MESSAGES, True) + " WHERE year = 2025 AND month = 6 AND day = 4)"
) + _TOP_LINES

STREAM_OPEN_CASES_SQL = paths_cte(source=_as_master(_MESSAGES, False)) + """
SELECT userid, min(epochtime) AS case_start, max(epochtime) AS last_click, count(*)::BIGINT AS clicks,
       arg_max(pageid_target, step) AS last_page
FROM tagged JOIN paths USING (userid, path_no) WHERE NOT resolved GROUP BY userid"""

STREAM_PAGE_ACTIVITY_SQL = paths_cte(source=_as_master(_MESSAGES, False)) + """
SELECT epochtime - ((epochtime % 3600000) + 3600000) % 3600000 AS hour_start, pageid_target AS page, count(*)::BIGINT AS clicks,
       count(DISTINCT userid)::BIGINT AS customers, count(*) FILTER (WHERE case_status)::BIGINT AS resolved,
       count(*) FILTER (WHERE case_status) / count(*) AS resolution_rate
FROM clicks GROUP BY ALL"""

RANK_DAY_PATHS_SQL = paths_cte(
    source="(SELECT * FROM click_master WHERE year = 2025 AND month = 6 AND day = 4)") + _TOP_LINES

PARSE_CLICK_JSON_LINES_SQL = "SELECT * FROM " + _json_lines("20250604")

JSON_LINES_PATH_FREQUENCIES_SQL = paths_cte(source=_as_master(_json_lines(None), False)) + """
SELECT path, count FROM freq"""

JSON_LINES_TOP_PATHS_SQL = paths_cte(source=_as_master(_json_lines(None), False)) + "\n" + top_sql("freq")
COUNT_DAY_FILE_PATHS_SQL = paths_cte(source=_as_master(_json_lines("20250604"), False)) + """
SELECT count(*)::BIGINT AS distinct_paths FROM freq"""

EXPORT_CLICKS_CSV_SQL = paths_cte() + """
SELECT epochtime, userid, pageid_origin, pageid_target, case_status FROM clicks"""

_LATE_HOURS = f"(SELECT hour_start FROM ({LATE_CLICK_HOURS_SQL}))"
STALE_HOUR_RANKINGS_SQL = f"""
SELECT year, month, day, hour, value, count FROM ({HOURLY_PATH_RANKINGS_SQL})
WHERE make_timestamp(year, month, day, hour, 0, 0) IN {_LATE_HOURS}"""

COMPACT_MASTER_TABLE_SQL = """
SELECT DISTINCT * FROM click_master WHERE coalesce(epochtime, userid, pageid_origin, pageid_target, case_status) IS NOT NULL
UNION ALL
SELECT * FROM click_master WHERE coalesce(epochtime, userid, pageid_origin, pageid_target, case_status) IS NULL"""

BACKFILL_CLICK_FILES_SQL = f"""
SELECT * FROM click_master
UNION ALL
SELECT * FROM {_as_master("""(
  SELECT epochtime, userid, pageid_origin, pageid_target, case_status FROM """ + _json_lines(None) + """
  WHERE coalesce(epochtime, userid, pageid_origin, pageid_target, case_status) IS NOT NULL
  EXCEPT SELECT epochtime, userid, pageid_origin, pageid_target, case_status FROM click_master)""", True)}"""

STREAM_PUBLISH_CLICK_FILES_SQL = f"""
SELECT userid::VARCHAR AS message_key, epochtime::VARCHAR AS epochtime, userid::VARCHAR AS userid,
       pageid_origin::VARCHAR AS pageid_origin, pageid_target::VARCHAR AS pageid_target,
       CASE case_status WHEN true THEN 'True' WHEN false THEN 'False' END AS case_status
FROM ({typed_sql(_as_master(_json_lines(None), False))}) WHERE userid IS NOT NULL"""

_RANKINGS_CTE = """
WITH f AS (
  SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS run_id,
         regexp_extract(object_key, '([^/]*)$', 1) AS name, line
  FROM result_objects
),
lines AS (
  SELECT run_id, json_extract(line, '$.value')::INTEGER[] AS path, json_extract(line, '$.count')::BIGINT AS count
  FROM f
  WHERE suffix(name, '.json') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_') AND line IS NOT NULL
)"""

LIST_RESULT_RUNS_SQL = _RANKINGS_CTE + "\nSELECT DISTINCT run_id FROM lines"
LOAD_RUN_RANKINGS_SQL = _RANKINGS_CTE + "\nSELECT run_id, path, count FROM lines"
SHOW_RUN_RANKINGS_SQL = _RANKINGS_CTE + f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY count DESC, path)::INTEGER AS rank,
       {label('path')} AS path_label, count
FROM lines"""
RUN_SANKEY_EDGES_SQL = _RANKINGS_CTE + "\nSELECT run_id, " + edges_sql("lines").removeprefix("SELECT ")
