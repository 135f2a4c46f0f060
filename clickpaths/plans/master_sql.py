"""DuckDB statements that state what the master-table jobs return.

They use plain window functions over each user's whole history, the simplest
correct formulation, and serve the tests as independent statements of the
results. They read a view named `click_master`; `paths_cte` also serves
other click sources.
"""

# Typed, usable clicks with their step and path number, then one row per path.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
INTEGER_SQL = "CASE WHEN regexp_full_match({c}, '\\s*[-+]?[0-9]+\\s*') THEN TRY_CAST(" + _TRIM + " AS {t}) END"
_FLAG = (
    "CASE WHEN lower(" + _TRIM + ") IN ('t', 'true', 'y', 'yes', '1') THEN true "
    "WHEN lower(" + _TRIM + ") IN ('f', 'false', 'n', 'no', '0') THEN false END"
)


def typed_sql(source: str) -> str:
    """Types the text fields of `source`, a relation with the master table's
    nine columns."""
    return f"""
SELECT {INTEGER_SQL.format(c='epochtime', t='BIGINT')} AS epochtime,
       {INTEGER_SQL.format(c='userid', t='INTEGER')} AS userid,
       {INTEGER_SQL.format(c='pageid_origin', t='INTEGER')} AS pageid_origin,
       {INTEGER_SQL.format(c='pageid_target', t='INTEGER')} AS pageid_target,
       {_FLAG.format(c='case_status')} AS case_status,
       year, month, day, hour
FROM {source}
"""


TYPED_CLICKS_SQL = typed_sql("click_master")

_ORDER = "epochtime, case_status, pageid_target, pageid_origin NULLS FIRST"


def paths_cte(keys: str = "", source: str = "click_master") -> str:
    """Clicks, steps and paths of `source` with `keys` (plus userid) naming
    one history."""
    part = f"{keys}, userid" if keys else "userid"
    keep = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(",")) if keys else "true"
    return f"""
WITH typed AS ({typed_sql(source)}),
clicks AS (
  SELECT epochtime, userid, pageid_origin, pageid_target, coalesce(case_status, false) AS case_status,
         year, month, day, hour
  FROM typed
  WHERE userid IS NOT NULL AND epochtime IS NOT NULL AND pageid_target IS NOT NULL AND {keep}
),
tagged AS (
  SELECT *,
         row_number() OVER (PARTITION BY {part} ORDER BY {_ORDER}) AS step,
         coalesce(sum(case_status::INT) OVER (PARTITION BY {part} ORDER BY {_ORDER}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS path_no
  FROM clicks
),
paths AS (
  SELECT {part}, path_no, min(epochtime) AS path_start,
         list(pageid_target ORDER BY step) AS path, count(*)::INT AS path_length,
         bool_or(case_status) AS resolved
  FROM tagged GROUP BY {part}, path_no
),
empties AS (
  SELECT {part}, []::INTEGER[] AS path FROM paths
  QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY path_no DESC) = 1 AND resolved
),
freq AS (SELECT path, count(*)::BIGINT AS count FROM paths GROUP BY path),
freq_empty AS (
  SELECT path, count(*)::BIGINT AS count
  FROM (SELECT path FROM paths UNION ALL SELECT path FROM empties) GROUP BY path
)"""


PATHS_CTE = paths_cte()
DAILY_PATHS_CTE = paths_cte("year, month, day")
HOURLY_PATHS_CTE = paths_cte("year, month, day, hour")


def label(expr: str) -> str:
    """A list as text, such as [28, 35]."""
    return f"'[' || array_to_string({expr}, ', ') || ']'"


def top_sql(source: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY count DESC, path)::INTEGER AS rank,
       {label('path')} AS path_label, count
FROM {source} ORDER BY count DESC, path LIMIT 1000"""


def edges_sql(source: str) -> str:
    return f"""SELECT CASE WHEN len(path) = 1 THEN 'self' ELSE {label('path[1:len(path) - 1]')} END AS source,
       '1' AS target, count AS weight
FROM {source} WHERE len(path) > 0 AND path[len(path)] = 1"""


PATH_FREQUENCIES_SQL = PATHS_CTE + "\nSELECT path, count FROM freq"
PATH_FREQUENCIES_WITH_EMPTY_SQL = PATHS_CTE + "\nSELECT path, count FROM freq_empty"
RESOLVED_PATH_FREQUENCIES_SQL = PATHS_CTE + """
SELECT path, count(*)::BIGINT AS count FROM paths WHERE resolved GROUP BY path"""
SHORTEST_RESOLVED_PATHS_SQL = PATHS_CTE + """,
found AS (SELECT path[1] AS start_page, path[len(path)] AS resolving_page, path, len(path)::INT AS path_length,
                 count(*)::BIGINT AS count FROM paths WHERE resolved GROUP BY path),
pairs AS (SELECT start_page, resolving_page, min(path_length) AS path_length, sum(count)::BIGINT AS group_paths,
                 sum(count * path_length) / sum(count) AS mean_length FROM found GROUP BY ALL)
SELECT start_page, resolving_page, path, path_length, count, group_paths, mean_length
FROM found JOIN pairs USING (start_page, resolving_page, path_length)"""
DISTINCT_PATH_COUNT_SQL = PATHS_CTE + "\nSELECT count(*)::BIGINT AS distinct_paths FROM freq"
DISTINCT_PATH_COUNT_WITH_EMPTY_SQL = PATHS_CTE + "\nSELECT count(*)::BIGINT AS distinct_paths FROM freq_empty"
RANKED_TOP_PATHS_SQL = PATHS_CTE + "\n" + top_sql("freq")
RANKED_TOP_PATHS_WITH_EMPTY_SQL = PATHS_CTE + "\n" + top_sql("freq_empty")
PATHS_ENDING_AT_PAGE_SQL = PATHS_CTE + """
SELECT path, count FROM freq WHERE len(path) > 0 AND path[len(path)] = 1"""
SANKEY_EDGES_COMPLETE_SQL = PATHS_CTE + "\n" + edges_sql("freq")
SANKEY_EDGES_TOP1000_SQL = PATHS_CTE + """,
top AS (SELECT path, count FROM freq ORDER BY count DESC, path LIMIT 1000)
""" + edges_sql("top")

PATH_LENGTH_DISTRIBUTION_SQL = PATHS_CTE + """
SELECT path_length, count(*)::BIGINT AS paths,
       count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY path_length"""
MEAN_PATH_LENGTH_SQL = PATHS_CTE + """
SELECT avg(path_length) AS mean_length FROM paths WHERE resolved"""
PATH_LENGTH_VARIANCE_SQL = PATHS_CTE + """
SELECT var_pop(path_length) AS var_length FROM paths WHERE resolved"""

_TURNS = """,
turns AS (
  SELECT userid, path_no, pageid_target AS page
  FROM (SELECT *, lag(pageid_target) OVER w AS prev_page, lead(pageid_target) OVER w AS next_page
        FROM tagged WINDOW w AS (PARTITION BY userid, path_no ORDER BY step))
  WHERE prev_page = next_page AND pageid_target <> prev_page
)"""
FLAG_TURNAROUNDS_SQL = PATHS_CTE + _TURNS + """
SELECT p.userid, p.path_no, count(t.page)::INTEGER AS turnarounds, count(t.page) > 0 AS has_turnaround
FROM paths p LEFT JOIN turns t ON p.userid = t.userid AND p.path_no = t.path_no
GROUP BY p.userid, p.path_no"""
TURNAROUND_RATES_SQL = PATHS_CTE + _TURNS + """,
visits AS (SELECT pageid_target AS page, count(*)::BIGINT AS visits FROM clicks GROUP BY 1),
per_page AS (SELECT page, count(*)::BIGINT AS turnarounds FROM turns GROUP BY 1)
SELECT v.page, v.visits, coalesce(p.turnarounds, 0)::BIGINT AS turnarounds,
       coalesce(p.turnarounds, 0) / v.visits AS rate
FROM visits v LEFT JOIN per_page p ON v.page = p.page"""

UNEXPECTED_TURNAROUNDS_SQL = PATHS_CTE + _TURNS + """,
inner_clicks AS (
  SELECT pageid_target AS page, count(*)::BIGINT AS n
  FROM (SELECT *, lag(step) OVER w AS before, lead(step) OVER w AS after FROM tagged WINDOW w AS (PARTITION BY userid, path_no ORDER BY step))
  WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY 1),
per_page AS (SELECT i.page, n, (SELECT count(*) FROM turns t WHERE t.page = i.page)::BIGINT AS t FROM inner_clicks i),
site AS (SELECT sum(t) / sum(n) AS p FROM per_page),
scored AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (t - n * p) / sqrt(n * p * (1 - p)) END AS z FROM per_page, site)
SELECT page, n AS passages, t AS turnarounds, t / n AS rate, n * p AS expected, z AS z_score, coalesce(z > 3, false) AS unexpected
FROM scored"""

PAGE_OUTCOMES_SQL = PATHS_CTE + """,
placed AS (SELECT t.pageid_target AS page, resolved,
                  row_number() OVER (PARTITION BY t.userid, t.path_no ORDER BY step DESC) - 1 AS to_go
           FROM tagged t JOIN paths p ON t.userid = p.userid AND t.path_no = p.path_no)
SELECT page, count(*)::BIGINT AS visits, count(*) FILTER (WHERE resolved AND to_go = 0)::BIGINT AS resolved,
       count(*) FILTER (WHERE NOT resolved AND to_go = 0)::BIGINT AS abandoned,
       count(*) FILTER (WHERE resolved AND to_go = 0) / count(*) AS resolution_rate,
       avg(to_go) FILTER (WHERE resolved) AS clicks_to_success
FROM placed GROUP BY page"""

SITE_CHANGE_COMPARISON_SQL = PATHS_CTE + """,
timed AS (SELECT userid, path_no, min(epochtime) AS first_click, max(epochtime) AS last_click FROM tagged GROUP BY ALL),
sided AS (SELECT path[1] AS entry_page, len(path) AS n, resolved, last_click < 1749081600000 AS earlier
          FROM paths JOIN timed USING (userid, path_no) WHERE last_click < 1749081600000 OR first_click >= 1749081600000),
pages AS (
  SELECT entry_page, count(*) FILTER (WHERE earlier) AS pb, count(*) FILTER (WHERE NOT earlier) AS pa,
         count(*) FILTER (WHERE earlier AND resolved) AS nb, count(*) FILTER (WHERE NOT earlier AND resolved) AS na,
         avg(n) FILTER (WHERE earlier AND resolved) AS lb, avg(n) FILTER (WHERE NOT earlier AND resolved) AS la,
         var_samp(n) FILTER (WHERE earlier AND resolved) AS vb, var_samp(n) FILTER (WHERE NOT earlier AND resolved) AS va
  FROM sided GROUP BY entry_page)
SELECT entry_page, pb::BIGINT AS paths_before, pa::BIGINT AS paths_after, nb / nullif(pb, 0) AS share_before,
       na / nullif(pa, 0) AS share_after, lb AS length_before, la AS length_after,
       (la - lb) / nullif(sqrt(va / na + vb / nb), 0) AS length_t
FROM pages"""

RESOLUTION_CURVES_SQL = PATHS_CTE + """,
lengths AS (SELECT path[1] AS entry_page, path_length AS clicks, count(*) FILTER (WHERE resolved)::BIGINT AS solved,
                   count(*) FILTER (WHERE NOT resolved)::BIGINT AS unsolved FROM paths GROUP BY ALL),
risks AS (SELECT a.entry_page, a.clicks, a.solved, a.unsolved, sum(b.solved + b.unsolved)::BIGINT AS at_risk
          FROM lengths a JOIN lengths b ON a.entry_page = b.entry_page AND b.clicks >= a.clicks GROUP BY ALL)
SELECT a.entry_page, a.clicks, a.at_risk, a.solved, a.unsolved, 1 - product(1 - b.solved / b.at_risk) AS solved_share
FROM risks a JOIN risks b ON a.entry_page = b.entry_page AND b.clicks <= a.clicks GROUP BY ALL"""

DAILY_PATH_SUMMARY_SQL = DAILY_PATHS_CTE + """
SELECT year, month, day, sum(path_length)::BIGINT AS clicks, count(*)::BIGINT AS paths,
       count(*) FILTER (WHERE resolved)::BIGINT AS resolved_paths,
       count(DISTINCT path)::BIGINT AS distinct_paths,
       avg(path_length) FILTER (WHERE resolved) AS mean_length,
       var_pop(path_length) FILTER (WHERE resolved) AS var_length
FROM paths GROUP BY year, month, day"""
HOURLY_PATH_RANKINGS_SQL = HOURLY_PATHS_CTE + """
SELECT year, month, day, hour, path AS value, count(*)::BIGINT AS count
FROM paths GROUP BY year, month, day, hour, path
QUALIFY row_number() OVER (PARTITION BY year, month, day, hour ORDER BY count(*) DESC, path) <= 1000"""

ORDER_CLICKS_SQL = PATHS_CTE + """
SELECT epochtime, userid, pageid_origin, pageid_target, case_status, step::INTEGER AS step FROM tagged"""
ASSIGN_PATH_NUMBERS_SQL = PATHS_CTE + """
SELECT userid, step::INTEGER AS step, epochtime, pageid_target, case_status, path_no FROM tagged"""
DERIVE_CLICK_ORIGIN_SQL = PATHS_CTE + """
SELECT userid, step::INTEGER AS step, pageid_target, case_status,
       CASE WHEN NOT lag(case_status) OVER w THEN lag(pageid_target) OVER w END AS derived_origin
FROM tagged WINDOW w AS (PARTITION BY userid ORDER BY step)"""
USER_HISTORIES_SQL = PATHS_CTE + """
SELECT userid,
       list({'epochtime': epochtime, 'pageid_origin': pageid_origin, 'pageid_target': pageid_target,
             'case_status': case_status} ORDER BY step) AS clicks,
       count(*)::INTEGER AS n_clicks
FROM tagged GROUP BY userid"""
RESOLVE_PATHS_SQL = PATHS_CTE + "\nSELECT userid, path_no, path, resolved FROM paths"
PATH_RECORDS_SQL = PATHS_CTE + "\nSELECT path_start, userid, path, path_length FROM paths"
PREVIEW_USER_PATHS_SQL = PATHS_CTE + """
SELECT userid, list(path ORDER BY path_no) AS paths
FROM paths WHERE userid = (SELECT min(userid) FROM paths) GROUP BY userid"""

CLICKS_FOR_HOUR_SQL = """
SELECT * FROM click_master WHERE year = 2025 AND month = 6 AND day = 4 AND hour = 13"""
UNUSABLE_CLICKS_SQL = f"""
SELECT *, bad_time OR bad_user OR bad_page AS _any FROM (
  SELECT *, {INTEGER_SQL.format(c='epochtime', t='BIGINT')} IS NULL AS bad_time,
            {INTEGER_SQL.format(c='userid', t='INTEGER')} IS NULL AS bad_user,
            {INTEGER_SQL.format(c='pageid_target', t='INTEGER')} IS NULL AS bad_page
  FROM click_master)
WHERE bad_time OR bad_user OR bad_page"""
UNUSABLE_CLICKS_SQL = f"""
SELECT epochtime, userid, pageid_origin, pageid_target, case_status, year, month, day, hour,
       bad_time, bad_user, bad_page FROM ({UNUSABLE_CLICKS_SQL})"""
DAILY_PATH_RANKINGS_SQL = DAILY_PATHS_CTE + """
SELECT year, month, day, path AS value, count(*)::BIGINT AS count
FROM paths GROUP BY year, month, day, path
QUALIFY row_number() OVER (PARTITION BY year, month, day ORDER BY count(*) DESC, path) <= 1000"""
