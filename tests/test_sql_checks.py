"""Jobs cross-checked against DuckDB statements over the same tables."""

import pytest

from sessionlens.operators import (balances, baskets, category_totals, cohort, funnel, graph, ledger, log_audit, lookup, page_flow, page_paths, products, ranking,
                                  records, report_tasks, sampling, sessions, staff, statements, tasks)
from sessionlens.plans import session_task
from sessionlens.sources import actions, catalog, cells, delimited
from sessionlens.streaming import search_trends
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CHECKS = [
    ("normalize_actions", actions.normalize_actions, actions.NORMALIZED_ACTIONS_SQL),
    ("scan_actions_by_date", actions.scan_actions_by_date, actions.SCAN_ACTIONS_BY_DATE_SQL),
    ("action_time_features", actions.action_time_features, actions.ACTION_TIME_FEATURES_SQL),
    ("session_summary", sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    ("sessions_with_users", sessions.sessions_with_users, sessions.SESSIONS_WITH_USERS_SQL),
    ("visit_length_histogram", sessions.visit_length_histogram, sessions.VISIT_LENGTH_HISTOGRAM_SQL),
    ("step_length_histogram", sessions.step_length_histogram, sessions.STEP_LENGTH_HISTOGRAM_SQL),
    ("parse_task_params", tasks.parse_task_params, tasks.TASK_PARAMS_SQL),
    ("filter_sessions", cohort.filter_sessions, cohort.FILTER_SESSIONS_SQL),
    ("filtered_session_actions", cohort.filtered_session_actions, cohort.FILTERED_SESSION_ACTIONS_SQL),
    ("filter_age_range", cohort.filter_age_range, cohort.FILTER_AGE_RANGE_SQL),
    ("filter_professions", cohort.filter_professions, cohort.FILTER_PROFESSIONS_SQL),
    ("filter_cities", cohort.filter_cities, cohort.FILTER_CITIES_SQL),
    ("filter_sex", cohort.filter_sex, cohort.FILTER_SEX_SQL),
    ("filter_keywords", cohort.filter_keywords, cohort.FILTER_KEYWORDS_SQL),
    ("filter_clicked_categories", cohort.filter_clicked_categories, cohort.FILTER_CLICKED_CATEGORIES_SQL),
    ("cohort_funnel", funnel.cohort_funnel, funnel.COHORT_FUNNEL_SQL),
    ("page_flow", page_flow.page_flow, page_flow.PAGE_FLOW_SQL),
    ("run_page_tasks", report_tasks.run_page_tasks, report_tasks.RUN_PAGE_TASKS_SQL),
    ("run_product_tasks", report_tasks.run_product_tasks, report_tasks.RUN_PRODUCT_TASKS_SQL),
    ("action_log_audit", log_audit.action_log_audit, log_audit.ACTION_LOG_AUDIT_SQL),
    ("account_statements", statements.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    ("balance_as_of", balances.balance_as_of, balances.BALANCE_AS_OF_SQL),
    ("frequent_page_paths", page_paths.frequent_page_paths, page_paths.FREQUENT_PAGE_PATHS_SQL),
    ("products_ordered_together", baskets.products_ordered_together, baskets.PRODUCTS_ORDERED_TOGETHER_SQL),
    ("streaming_search_trends", search_trends.streaming_search_trends, search_trends.SEARCH_TRENDS_SQL),
    ("category_report_totals", category_totals.category_report_totals, category_totals.CATEGORY_REPORT_TOTALS_SQL),
    ("category_counts", ranking.category_counts, ranking.CATEGORY_COUNTS_SQL),
    ("top_categories", ranking.top_categories, ranking.TOP_CATEGORIES_SQL),
    ("top_category_session_clicks", ranking.top_category_session_clicks, ranking.TOP_CATEGORY_SESSION_CLICKS_SQL),
    ("top_sessions_per_category", ranking.top_sessions_per_category, ranking.TOP_SESSIONS_PER_CATEGORY_SQL),
    ("top_session_detail", ranking.top_session_detail, ranking.TOP_SESSION_DETAIL_SQL),
    ("visited_categories", ranking.visited_categories, ranking.VISITED_CATEGORIES_SQL),
    ("category_click_counts", ranking.category_click_counts, ranking.CATEGORY_CLICK_COUNTS_SQL),
    ("category_order_counts", ranking.category_order_counts, ranking.CATEGORY_ORDER_COUNTS_SQL),
    ("category_pay_counts", ranking.category_pay_counts, ranking.CATEGORY_PAY_COUNTS_SQL),
    ("session_category_clicks", ranking.session_category_clicks, ranking.SESSION_CATEGORY_CLICKS_SQL),
    ("sessions_per_hour", sampling.sessions_per_hour, sampling.SESSIONS_PER_HOUR_SQL),
    ("hourly_sample_quota", sampling.hourly_sample_quota, sampling.HOURLY_SAMPLE_QUOTA_SQL),
    ("session_random_extract", sampling.session_random_extract, sampling.SESSION_RANDOM_EXTRACT_SQL),
    ("sampled_session_detail", sampling.sampled_session_detail, sampling.SAMPLED_SESSION_DETAIL_SQL),
    ("semi_join", staff.semi_join, staff.SEMI_JOIN_SQL),
    ("anti_join", staff.anti_join, staff.ANTI_JOIN_SQL),
    ("broadcast_left_join", staff.broadcast_left_join, staff.BROADCAST_LEFT_JOIN_SQL),
    ("band_join", staff.band_join, staff.BAND_JOIN_SQL),
    ("graded_staff_report", staff.graded_staff_report, staff.GRADED_STAFF_REPORT_SQL),
    ("group_count_label", staff.group_count_label, staff.GROUP_COUNT_LABEL_SQL),
    ("group_collect_list", staff.group_collect_list, staff.GROUP_COLLECT_LIST_SQL),
    ("group_count_distinct", staff.group_count_distinct, staff.GROUP_COUNT_DISTINCT_SQL),
    ("filter_equals_project", staff.filter_equals_project, staff.FILTER_EQUALS_PROJECT_SQL),
    ("filter_column_compare", staff.filter_column_compare, staff.FILTER_COLUMN_COMPARE_SQL),
    ("filter_like", staff.filter_like, staff.FILTER_LIKE_SQL),
    ("filter_length", staff.filter_length, staff.FILTER_LENGTH_SQL),
    ("project_decimal_rate", staff.project_decimal_rate, staff.PROJECT_DECIMAL_RATE_SQL),
    ("project_null_default", staff.project_null_default, staff.PROJECT_NULL_DEFAULT_SQL),
    ("project_null_flag", staff.project_null_flag, staff.PROJECT_NULL_FLAG_SQL),
    ("sort_limit", staff.sort_limit, staff.SORT_LIMIT_SQL),
    ("ledger_order", ledger.ledger_order, ledger.LEDGER_ORDER_SQL),
    ("wide_to_cells", cells.wide_to_cells, cells.WIDE_TO_CELLS_SQL),
    ("sorted_cell_export", cells.sorted_cell_export, cells.SORTED_CELL_EXPORT_SQL),
    ("extract_json_fields", products.extract_json_fields, products.EXTRACT_JSON_FIELDS_SQL),
    ("broadcast_user_lookup", lookup.broadcast_user_lookup, lookup.BROADCAST_USER_LOOKUP_SQL),
    ("rewrite_kv_records", records.rewrite_kv_records, records.REWRITE_KV_RECORDS_SQL),
    ("scan_catalog_table", catalog.scan_catalog_table, catalog.SCAN_CATALOG_TABLE_SQL),
    ("delimited_text_roundtrip", delimited.delimited_text_roundtrip, "SELECT * FROM user_profiles"),
    ("session_aggr_stat", session_task.session_aggr_stat, session_task.SESSION_AGGR_STAT_SQL),
    ("session_detail", session_task.session_detail, session_task.SESSION_DETAIL_SQL),
    ("run_session_task", session_task.run_session_task, session_task.RUN_SESSION_TASK_SQL),
    ("write_task_results", session_task.write_task_results, session_task.WRITE_TASK_RESULTS_SQL),
    ("graph_vertices", graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    ("weak_components", graph.weak_components, graph.WEAK_COMPONENTS_SQL),
    ("strong_components", graph.strong_components, graph.STRONG_COMPONENTS_SQL),
    ("cycle_edges", graph.cycle_edges, graph.CYCLE_EDGES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_matches_sql(spark, folder_name, name, job, sql):
    from tests.conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
