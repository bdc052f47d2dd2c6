"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.helpers import canon, duckdb_rows
from tickweb.plans import documents, history, messages, pageviews, scores, symbols, weblogs
from tickweb.streaming import jobs as streams
from tickweb.streaming import quote_bars

CASES = [
    (weblogs.daily_ip_hits, weblogs.DAILY_IP_HITS_DUCKDB_SQL),
    (weblogs.status_hits, weblogs.STATUS_HITS_DUCKDB_SQL),
    (weblogs.ip_bytes_total, weblogs.IP_BYTES_TOTAL_DUCKDB_SQL),
    (weblogs.access_totals, weblogs.ACCESS_TOTALS_DUCKDB_SQL),
    (weblogs.top_ips, weblogs.TOP_IPS_DUCKDB_SQL),
    (weblogs.rejected_lines, weblogs.ACCESS_LOG_REJECTS_DUCKDB_SQL),
    (pageviews.daily_pv, pageviews.DAILY_PV_DUCKDB_SQL),
    (pageviews.daily_uv, pageviews.DAILY_UV_DUCKDB_SQL),
    (pageviews.pv_uv_report, pageviews.PV_UV_REPORT_DUCKDB_SQL),
    (scores.class_sizes, scores.CLASS_SIZES_DUCKDB_SQL),
    (scores.class_total_sums, scores.CLASS_TOTAL_SUMS_DUCKDB_SQL),
    (documents.line_frequency, documents.LINE_FREQUENCY_DUCKDB_SQL),
    (documents.text_char_total, documents.TEXT_CHAR_TOTAL_DUCKDB_SQL),
    (documents.word_count, documents.WORD_COUNT_DUCKDB_SQL),
    (symbols.symbols_pending, symbols.SYMBOLS_PENDING_DUCKDB_SQL),
    (symbols.registry_mark_fetched, symbols.REGISTRY_MARK_FETCHED_DUCKDB_SQL),
    (weblogs.heavy_hitter_ips, weblogs.HEAVY_HITTER_IPS_DUCKDB_SQL),
    (weblogs.pv_uv_by_month, weblogs.PV_UV_BY_MONTH_DUCKDB_SQL),
    (weblogs.ip_bytes_top3, weblogs.IP_BYTES_TOP3_DUCKDB_SQL),
    (pageviews.page_view_validate, pageviews.PAGE_VIEW_VALIDATE_DUCKDB_SQL),
    (scores.score_sheet_clean, scores.SCORE_SHEET_CLEAN_DUCKDB_SQL),
    (scores.score_order, scores.SCORE_ORDER_DUCKDB_SQL),
    (scores.score_secondary_sort, scores.SCORE_SECONDARY_SORT_DUCKDB_SQL),
    (scores.subject_top_k, scores.SUBJECT_TOP_K_DUCKDB_SQL),
    (scores.class_top3, scores.CLASS_TOP3_DUCKDB_SQL),
    (scores.class_bottom3, scores.CLASS_BOTTOM3_DUCKDB_SQL),
    (scores.class_members, scores.CLASS_MEMBERS_DUCKDB_SQL),
    (documents.word_count_sorted, documents.WORD_COUNT_SORTED_DUCKDB_SQL),
    (messages.quote_session_tag, messages.QUOTE_SESSION_TAG_DUCKDB_SQL),
    (history.history_jsonp_parse, history.HISTORY_JSONP_PARSE_DUCKDB_SQL),
    (history.history_reply_quarantine, history.HISTORY_REPLY_QUARANTINE_DUCKDB_SQL),
    (history.history_replies_to_bars, history.HISTORY_REPLIES_TO_BARS_DUCKDB_SQL),
    (history.bars_with_exchange, history.BARS_WITH_EXCHANGE_DUCKDB_SQL),
    (history.symbol_volume_ranking, history.SYMBOL_VOLUME_RANKING_DUCKDB_SQL),
    (history.latest_bars_take, history.LATEST_BARS_TAKE_DUCKDB_SQL),
    (history.registry_bar_counts, history.REGISTRY_BAR_COUNTS_DUCKDB_SQL),
    (history.bar_price_scaled, history.BAR_PRICE_SCALED_DUCKDB_SQL),
    (history.symbol_bar_cogroup, history.SYMBOL_BAR_COGROUP_DUCKDB_SQL),
    (history.bars_partitioned_store, history.BARS_PARTITIONED_STORE_DUCKDB_SQL),
    (symbols.history_request_manifest, symbols.HISTORY_REQUEST_MANIFEST_DUCKDB_SQL),
    (documents.line_length_udf, documents.LINE_LENGTH_DUCKDB_SQL),
    (streams.message_partition_audit, streams.MESSAGE_PARTITION_AUDIT_DUCKDB_SQL),
    (quote_bars.quote_minute_bars, quote_bars.QUOTE_MINUTE_BARS_DUCKDB_SQL),
    (quote_bars.quote_close_check, quote_bars.QUOTE_CLOSE_CHECK_DUCKDB_SQL),
    (streams.stream_daily_ip_hits, streams.STREAM_DAILY_IP_HITS_DUCKDB_SQL),
    (streams.stream_pv_uv, streams.STREAM_PV_UV_DUCKDB_SQL),
    (history.bar_daily_returns, history.BAR_DAILY_RETURNS_DUCKDB_SQL),
    (weblogs.access_hourly_profile, weblogs.ACCESS_HOURLY_PROFILE_DUCKDB_SQL),
    (weblogs.access_log_sessions, weblogs.ACCESS_LOG_SESSIONS_DUCKDB_SQL),
    (weblogs.visit_page_flow, weblogs.VISIT_PAGE_FLOW_DUCKDB_SQL),
    (weblogs.daily_ip_hits_refreshed, weblogs.IP_HITS_DUCKDB_SQL),
    (weblogs.pv_uv_every_period, weblogs.PV_UV_EVERY_PERIOD_DUCKDB_SQL),
    (history.bars_weekly_monthly, history.BARS_WEEKLY_MONTHLY_DUCKDB_SQL),
    (history.bar_crossover_signals, history.BAR_CROSSOVER_SIGNALS_DUCKDB_SQL),
    (history.history_backfill_manifest, history.HISTORY_BACKFILL_MANIFEST_DUCKDB_SQL),
    (pageviews.visitor_weekly_retention, pageviews.VISITOR_WEEKLY_RETENTION_DUCKDB_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{scale} not available")
    got = canon(query(spark, data_dir).collect())
    want = canon(duckdb_rows(data_dir, sql))
    assert len(got) == len(want)
    assert got == want


def test_approximate_uv_is_exact_when_small_and_close_otherwise(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(data_dir):
        pytest.skip("sf0.1 not available")
    exact = {r.day: r.uv for r in pageviews.daily_uv(spark, data_dir).collect()}
    approx = {r.day: r.uv_estimate for r in pageviews.daily_uv_approx(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for day, uv in exact.items():
        assert approx[day] == uv if uv < 100 else abs(approx[day] - uv) <= 0.05 * uv


def test_rolling_reach_is_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(data_dir):
        pytest.skip("sf0.1 not available")
    exact = {day: counts for day, *counts in duckdb_rows(data_dir, pageviews.VISITOR_REACH_DUCKDB_SQL)}
    found = {r.day: [r.uv_7d, r.uv_30d] for r in pageviews.visitor_reach_rolling(spark, data_dir).collect()}
    assert set(found) == set(exact)
    for day, counts in exact.items():
        for uv, estimate in zip(counts, found[day]):
            assert estimate == uv if uv < 100 else abs(estimate - uv) <= 0.02 * uv
