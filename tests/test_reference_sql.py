"""Every batch job against a DuckDB statement of what it returns, written
independently of the Spark plan, on the smallest tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from clickflow.operators import (captcha_sql, catalogue_sql, decode_sql, logins_sql, logs_sql,
                                 products_sql, shopping_sql, windows_sql)
from clickflow.plans import batch
from compare import diff

CASES = {
    "decode_log_records": (batch.decode_log_records, decode_sql.DECODE_LOG_RECORDS_SQL),
    "rejected_log_records": (batch.rejected_log_records, decode_sql.REJECTED_LOG_RECORDS_SQL),
    "reject_summary": (batch.reject_summary, decode_sql.REJECT_SUMMARY_SQL),
    "view_events": (batch.view_events, decode_sql.VIEW_EVENTS_SQL),
    "verification_events": (batch.verification_events, decode_sql.VERIFICATION_EVENTS_SQL),
    "field_filter": (batch.field_filter, decode_sql.ERROR_LEVEL_RECORDS_SQL),
    "log_positions": (batch.log_positions, logs_sql.LOG_POSITIONS_SQL),
    "consumer_lag": (batch.consumer_lag, logs_sql.CONSUMER_LAG_SQL),
    "late_log_records": (batch.late_log_records, logs_sql.LATE_LOG_RECORDS_SQL),
    "login_batch_events": (batch.login_batch_events, logs_sql.LOGIN_BATCH_EVENTS_SQL),
    "login_failure_sources": (batch.login_failure_sources, logins_sql.LOGIN_FAILURE_SOURCES_SQL),
    "catalogue_history": (batch.catalogue_history, catalogue_sql.CATALOGUE_HISTORY_SQL),
    "product_funnel": (batch.product_funnel, shopping_sql.PRODUCT_FUNNEL_SQL),
    "also_viewed_products": (batch.also_viewed_products, shopping_sql.ALSO_VIEWED_PRODUCTS_SQL),
    "catalogue_latest": (batch.catalogue_latest, catalogue_sql.CATALOGUE_LATEST_SQL),
    "catalogue_upsert": (batch.catalogue_upsert, catalogue_sql.CATALOGUE_LATEST_SQL),
    "publish_catalogue": (batch.publish_catalogue, catalogue_sql.PUBLISHED_CATALOGUE_SQL),
    "product_view_counts": (batch.product_view_counts, products_sql.PRODUCT_VIEW_COUNTS_SQL),
    "product_view_count_changelog": (batch.product_view_count_changelog,
                                     products_sql.PRODUCT_VIEW_COUNT_CHANGELOG_SQL),
    "named_product_counts": (batch.named_product_counts, products_sql.NAMED_PRODUCT_COUNTS_SQL),
    "named_product_count_updates": (batch.named_product_count_updates,
                                    products_sql.NAMED_PRODUCT_COUNT_UPDATES_SQL),
    "product_count_snapshots": (batch.product_count_snapshots,
                                products_sql.PRODUCT_COUNT_SNAPSHOTS_SQL),
    "counter_topic_records": (batch.counter_topic_records, products_sql.COUNTER_TOPIC_RECORDS_SQL),
    "counts_round_trip": (batch.counts_round_trip, products_sql.COUNTS_ROUND_TRIP_SQL),
    "browser_product_sequence": (batch.browser_product_sequence,
                                 products_sql.BROWSER_PRODUCT_SEQUENCE_SQL),
    "browser_sessions": (batch.browser_sessions, windows_sql.BROWSER_SESSIONS_SQL),
    "browser_activity": (batch.browser_activity, windows_sql.BROWSER_ACTIVITY_SQL),
    "browser_activity_updates": (batch.browser_activity_updates,
                                 windows_sql.BROWSER_ACTIVITY_UPDATES_SQL),
    "deduped_views": (batch.deduped_views, windows_sql.DEDUPED_VIEWS_SQL),
    "unique_product_views": (batch.unique_product_views, windows_sql.UNIQUE_PRODUCT_VIEWS_SQL),
    "named_unique_product_views": (batch.named_unique_product_views,
                                   windows_sql.NAMED_UNIQUE_PRODUCT_VIEWS_SQL),
    "deduped_product_view_counts": (batch.deduped_product_view_counts,
                                    windows_sql.DEDUPED_PRODUCT_VIEW_COUNTS_SQL),
    "verified_browsers": (batch.verified_browsers, captcha_sql.VERIFIED_BROWSERS_SQL),
    "captcha_status": (batch.captcha_status, captcha_sql.CAPTCHA_STATUS_SQL),
    "captcha_status_changelog": (batch.captcha_status_changelog,
                                 captcha_sql.CAPTCHA_STATUS_CHANGELOG_SQL),
    "captcha_lookup_changelog": (batch.captcha_lookup_changelog,
                                 captcha_sql.CAPTCHA_LOOKUP_CHANGELOG_SQL),
    "captcha_threshold_feed": (batch.captcha_threshold_feed,
                               captcha_sql.CAPTCHA_THRESHOLD_FEED_SQL),
    "captcha_alerts": (batch.captcha_alerts, captcha_sql.CAPTCHA_ALERTS_SQL),
    "captcha_alerts_latest": (batch.captcha_alerts_latest, captcha_sql.CAPTCHA_ALERTS_LATEST_SQL),
    "captcha_topic_records": (batch.captcha_topic_records, captcha_sql.CAPTCHA_TOPIC_RECORDS_SQL),
    "captcha_lookup_table": (batch.captcha_lookup_table, captcha_sql.CAPTCHA_LOOKUP_TABLE_SQL),
    "captcha_outcomes": (batch.captcha_outcomes, captcha_sql.CAPTCHA_OUTCOMES_SQL),
    "keyed_fold": (batch.keyed_fold, products_sql.PRODUCT_VIEW_RUNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_statement(spark, data_root, folder, name):
    plan, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    problem = diff(plan(spark, tables), sql, tables)
    assert problem is None, problem
