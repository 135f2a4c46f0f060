"""Every job with a DuckDB statement of its result, compared on the shared
tables at scale 0.01 and on the small table copy with nulls and repeats."""

import pytest

from clickpaths.plans import event_jobs, event_sql, io_jobs, io_sql, master_jobs, master_sql
from compare import diff

CASES = {
    "path_frequencies": (master_jobs.path_frequencies, master_sql.PATH_FREQUENCIES_SQL),
    "path_frequencies_with_empty": (master_jobs.path_frequencies_with_empty,
                                    master_sql.PATH_FREQUENCIES_WITH_EMPTY_SQL),
    "resolved_path_frequencies": (master_jobs.resolved_path_frequencies, master_sql.RESOLVED_PATH_FREQUENCIES_SQL),
    "shortest_resolved_paths": (master_jobs.shortest_resolved_paths, master_sql.SHORTEST_RESOLVED_PATHS_SQL),
    "distinct_path_count": (master_jobs.distinct_path_count, master_sql.DISTINCT_PATH_COUNT_SQL),
    "distinct_path_count_with_empty": (master_jobs.distinct_path_count_with_empty,
                                       master_sql.DISTINCT_PATH_COUNT_WITH_EMPTY_SQL),
    "ranked_top_paths": (master_jobs.ranked_top_paths, master_sql.RANKED_TOP_PATHS_SQL),
    "ranked_top_paths_with_empty": (master_jobs.ranked_top_paths_with_empty,
                                    master_sql.RANKED_TOP_PATHS_WITH_EMPTY_SQL),
    "paths_ending_at_page": (master_jobs.paths_ending_at_page, master_sql.PATHS_ENDING_AT_PAGE_SQL),
    "sankey_edges_complete": (master_jobs.sankey_edges_complete, master_sql.SANKEY_EDGES_COMPLETE_SQL),
    "sankey_edges_top1000": (master_jobs.sankey_edges_top1000, master_sql.SANKEY_EDGES_TOP1000_SQL),
    "path_length_distribution": (master_jobs.path_length_distribution, master_sql.PATH_LENGTH_DISTRIBUTION_SQL),
    "flag_turnarounds": (master_jobs.flag_turnarounds, master_sql.FLAG_TURNAROUNDS_SQL),
    "turnaround_rates": (master_jobs.turnaround_rates, master_sql.TURNAROUND_RATES_SQL),
    "unexpected_turnarounds": (master_jobs.unexpected_turnarounds, master_sql.UNEXPECTED_TURNAROUNDS_SQL),
    "resolution_curves": (master_jobs.resolution_curves, master_sql.RESOLUTION_CURVES_SQL),
    "page_outcomes": (master_jobs.page_outcomes, master_sql.PAGE_OUTCOMES_SQL),
    "site_change_comparison": (master_jobs.site_change_comparison, master_sql.SITE_CHANGE_COMPARISON_SQL),
    "mean_path_length": (master_jobs.mean_path_length, master_sql.MEAN_PATH_LENGTH_SQL),
    "path_length_variance": (master_jobs.path_length_variance, master_sql.PATH_LENGTH_VARIANCE_SQL),
    "daily_path_summary": (master_jobs.daily_path_summary, master_sql.DAILY_PATH_SUMMARY_SQL),
    "hourly_path_rankings": (master_jobs.hourly_path_rankings, master_sql.HOURLY_PATH_RANKINGS_SQL),
    "daily_path_rankings": (master_jobs.daily_path_rankings, master_sql.DAILY_PATH_RANKINGS_SQL),
    "typed_clicks": (master_jobs.typed_clicks, master_sql.TYPED_CLICKS_SQL),
    "order_clicks": (master_jobs.order_clicks, master_sql.ORDER_CLICKS_SQL),
    "derive_click_origin": (master_jobs.derive_click_origin, master_sql.DERIVE_CLICK_ORIGIN_SQL),
    "user_histories": (master_jobs.user_histories, master_sql.USER_HISTORIES_SQL),
    "assign_path_numbers": (master_jobs.assign_path_numbers, master_sql.ASSIGN_PATH_NUMBERS_SQL),
    "resolve_paths": (master_jobs.resolve_paths, master_sql.RESOLVE_PATHS_SQL),
    "path_records": (master_jobs.path_records, master_sql.PATH_RECORDS_SQL),
    "preview_user_paths": (master_jobs.preview_user_paths, master_sql.PREVIEW_USER_PATHS_SQL),
    "clicks_for_hour": (master_jobs.clicks_for_hour, master_sql.CLICKS_FOR_HOUR_SQL),
    "unusable_clicks": (master_jobs.unusable_clicks, master_sql.UNUSABLE_CLICKS_SQL),
    "events_top_paths": (event_jobs.events_top_paths, event_sql.EVENTS_TOP_PATHS_SQL),
    "events_top_paths_with_empty": (event_jobs.events_top_paths_with_empty, event_sql.EVENTS_TOP_PATHS_WITH_EMPTY_SQL),
    "events_distinct_paths": (event_jobs.events_distinct_paths, event_sql.EVENTS_DISTINCT_PATHS_SQL),
    "events_path_length_stats": (event_jobs.events_path_length_stats, event_sql.EVENTS_PATH_LENGTH_STATS_SQL),
    "events_turnarounds": (event_jobs.events_turnarounds, event_sql.EVENTS_TURNAROUNDS_SQL),
    "events_sankey_edges": (event_jobs.events_sankey_edges, event_sql.EVENTS_SANKEY_EDGES_SQL),
    "events_path_records": (event_jobs.events_path_records, event_sql.EVENTS_PATH_RECORDS_SQL),
    "decode_click_messages": (io_jobs.decode_click_messages, io_sql.DECODE_CLICK_MESSAGES_SQL),
    "late_click_hours": (io_jobs.late_click_hours, io_sql.LATE_CLICK_HOURS_SQL),
    "ingest_click_stream": (io_jobs.ingest_click_stream, io_sql.INGEST_CLICK_STREAM_SQL),
    "stream_day_ranking": (io_jobs.stream_day_ranking, io_sql.STREAM_DAY_RANKING_SQL),
    "parse_click_json_lines": (io_jobs.parse_click_json_lines, io_sql.PARSE_CLICK_JSON_LINES_SQL),
    "json_lines_path_frequencies": (io_jobs.json_lines_path_frequencies, io_sql.JSON_LINES_PATH_FREQUENCIES_SQL),
    "json_lines_top_paths": (io_jobs.json_lines_top_paths, io_sql.JSON_LINES_TOP_PATHS_SQL),
    "count_day_file_paths": (io_jobs.count_day_file_paths, io_sql.COUNT_DAY_FILE_PATHS_SQL),
    "rank_day_paths": (io_jobs.rank_day_paths, io_sql.RANK_DAY_PATHS_SQL),
    "stream_open_cases": (io_jobs.stream_open_cases, io_sql.STREAM_OPEN_CASES_SQL),
    "stream_page_activity": (io_jobs.stream_page_activity, io_sql.STREAM_PAGE_ACTIVITY_SQL),
    "backfill_click_files": (io_jobs.backfill_click_files, io_sql.BACKFILL_CLICK_FILES_SQL),
    "stale_hour_rankings": (io_jobs.stale_hour_rankings, io_sql.STALE_HOUR_RANKINGS_SQL),
    "compact_master_table": (io_jobs.compact_master_table, io_sql.COMPACT_MASTER_TABLE_SQL),
    "stream_publish_click_files": (io_jobs.stream_publish_click_files, io_sql.STREAM_PUBLISH_CLICK_FILES_SQL),
    "export_clicks_csv": (io_jobs.export_clicks_csv, io_sql.EXPORT_CLICKS_CSV_SQL),
    "list_result_runs": (io_jobs.list_result_runs, io_sql.LIST_RESULT_RUNS_SQL),
    "load_run_rankings": (io_jobs.load_run_rankings, io_sql.LOAD_RUN_RANKINGS_SQL),
    "show_run_rankings": (io_jobs.show_run_rankings, io_sql.SHOW_RUN_RANKINGS_SQL),
    "run_sankey_edges": (io_jobs.run_sankey_edges, io_sql.RUN_SANKEY_EDGES_SQL),
}

# Queries checked on the small table copy with nulls, repeats and odd keys.
ODD = ["resolution_curves", "stream_page_activity", "backfill_click_files", "unexpected_turnarounds", "page_outcomes", "site_change_comparison", "flag_turnarounds", "resolved_path_frequencies", "stream_open_cases", "stale_hour_rankings", "compact_master_table", "stream_publish_click_files", "shortest_resolved_paths", "json_lines_top_paths", "path_length_distribution", "path_frequencies_with_empty", "ranked_top_paths", "daily_path_summary", "hourly_path_rankings",
       "typed_clicks", "derive_click_origin", "user_histories", "unusable_clicks", "turnaround_rates",
       "decode_click_messages", "late_click_hours", "stream_day_ranking", "json_lines_path_frequencies",
       "show_run_rankings", "run_sankey_edges", "events_top_paths_with_empty", "events_path_records"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql = CASES[name]
    assert diff(job(spark, sf001), sf001, sql) is None


@pytest.mark.parametrize("name", ODD)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert diff(job(spark, odd), odd, sql) is None
