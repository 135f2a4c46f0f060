"""DuckDB statements that state what the event-log jobs return.

They read a view named `events` and use plain windows over each user's whole
history. Event time is read as UTC microseconds and truncated to milliseconds.
"""

from clickpaths.plans.master_sql import edges_sql, label

EVENT_PATHS_CTE = """
WITH clicks AS (
  SELECT event_id AS seq, epoch_us(ts) // 1000 AS epochtime, user_id::INTEGER AS userid,
         TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) % 20 AS pageid_target,
         coalesce(event_type = 'purchase', false) AS case_status
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL
    AND TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) IS NOT NULL
),
tagged AS (
  SELECT *,
         row_number() OVER (PARTITION BY userid ORDER BY epochtime, seq, case_status, pageid_target) AS step,
         coalesce(sum(case_status::INT) OVER (PARTITION BY userid ORDER BY epochtime, seq, case_status, pageid_target
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS path_no
  FROM clicks
),
paths AS (
  SELECT userid, path_no, min(epochtime) AS path_start, list(pageid_target ORDER BY step) AS path,
         count(*)::INTEGER AS path_length, bool_or(case_status) AS resolved
  FROM tagged GROUP BY userid, path_no
),
empties AS (
  SELECT userid, []::INTEGER[] AS path FROM paths
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY path_no DESC) = 1 AND resolved
),
freq AS (SELECT path, count(*)::BIGINT AS count FROM paths GROUP BY path),
freq_empty AS (
  SELECT path, count(*)::BIGINT AS count
  FROM (SELECT path FROM paths UNION ALL SELECT path FROM empties) GROUP BY path
)"""


def _top(source: str) -> str:
    return f"""
SELECT {label('path')} AS path_label, row_number() OVER (ORDER BY count DESC, path)::INTEGER AS rank, count
FROM {source} ORDER BY count DESC, path LIMIT 1000"""


EVENTS_TOP_PATHS_SQL = EVENT_PATHS_CTE + _top("freq")
EVENTS_TOP_PATHS_WITH_EMPTY_SQL = EVENT_PATHS_CTE + _top("freq_empty")
EVENTS_DISTINCT_PATHS_SQL = EVENT_PATHS_CTE + "\nSELECT count(*)::BIGINT AS distinct_paths FROM freq"
EVENTS_PATH_LENGTH_STATS_SQL = EVENT_PATHS_CTE + """
SELECT count(*)::BIGINT AS resolved_paths, avg(path_length) AS mean_length, var_pop(path_length) AS var_length
FROM paths WHERE resolved"""
EVENTS_TURNAROUNDS_SQL = EVENT_PATHS_CTE + """
SELECT userid, path_no, position::INTEGER AS position, pageid_target AS page
FROM (SELECT *, lag(pageid_target) OVER w AS prev_page, lead(pageid_target) OVER w AS next_page,
             row_number() OVER w AS position
      FROM tagged WINDOW w AS (PARTITION BY userid, path_no ORDER BY step))
WHERE prev_page = next_page AND pageid_target <> prev_page"""
EVENTS_SANKEY_EDGES_SQL = EVENT_PATHS_CTE + "\n" + edges_sql("freq")
EVENTS_PATH_RECORDS_SQL = EVENT_PATHS_CTE + """
SELECT path_start, userid, path, path_length, resolved FROM paths"""
