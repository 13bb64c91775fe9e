"""Tests that every query with an exact result matches its reference SQL."""

import re

import pytest

from footfall.plans import (
    ads,
    ads_sql,
    audiences,
    audiences_sql,
    delays,
    delays_sql,
    ingestion,
    ingestion_sql,
    items,
    items_sql,
    journeys,
    journeys_sql,
    logins,
    logins_sql,
    networks,
    networks_sql,
    pages,
    pages_sql,
    totals,
    totals_sql,
    visitors,
    visitors_sql,
)
from tests.helpers import assert_matches_sql, get_physical_plan

QUERIES = [
    (ingestion.ingest_behavior, ingestion_sql.BEHAVIOR_RECORDS),
    (ingestion.ingest_behavior_topic, ingestion_sql.BEHAVIOR_MESSAGE_RECORDS),
    (ingestion.consumer_group_resume_job, ingestion_sql.CONSUMER_GROUP_PROGRESS),
    (ingestion.ingest_access_log, ingestion_sql.ACCESS_RECORDS),
    (ingestion.ingest_ad_clicks, ingestion_sql.AD_CLICK_RECORDS),
    (ingestion.ingest_logins, ingestion_sql.LOGIN_RECORDS),
    (ingestion.ingest_quarantine, ingestion_sql.MALFORMED_LINES),
    (items.item_view_counts, items_sql.ITEM_VIEW_COUNTS),
    (items.hot_items, items_sql.HOT_ITEMS),
    (items.hot_items_report, items_sql.HOT_ITEMS_REPORT),
    (items.hot_items_per_category, items_sql.HOT_ITEMS_PER_CATEGORY),
    (items.hot_items_by_visitors, items_sql.HOT_ITEMS_BY_VISITORS),
    (items.hot_items_without_flagged_users, items_sql.HOT_ITEMS_WITHOUT_FLAGGED_USERS),
    (items.hot_item_streaks, items_sql.HOT_ITEM_STREAKS),
    (items.trending_items, items_sql.TRENDING_ITEMS),
    (items.item_view_counts_merge, items_sql.ITEM_VIEW_COUNTS),
    (items.hot_items_job, items_sql.HOT_ITEMS_FROM_TOPIC),
    (items.hot_items_live_subscription, items_sql.HOT_ITEMS_FROM_TOPIC),
    (items.stream_hot_items, items_sql.HOT_ITEMS),
    (pages.page_view_counts, pages_sql.PAGE_VIEW_COUNTS),
    (pages.hot_pages, pages_sql.HOT_PAGES),
    (pages.hot_pages_report, pages_sql.HOT_PAGES_REPORT),
    (pages.late_request_audit, pages_sql.LATE_REQUEST_AUDIT),
    (pages.page_count_revisions, pages_sql.PAGE_COUNT_REVISIONS),
    (pages.hot_pages_revised_windows, pages_sql.HOT_PAGES_REVISED_WINDOWS),
    (pages.hot_pages_job, pages_sql.HOT_PAGES_FROM_LINES),
    (pages.hot_pages_live_reports, pages_sql.PAGE_REPORT_EDITIONS),
    (pages.stream_page_view_counts, pages_sql.PAGE_VIEW_COUNTS),
    (visitors.unique_visitors, visitors_sql.UNIQUE_VISITORS),
    (visitors.unique_visitors_bitmap, visitors_sql.BITMAP_VISITORS),
    (visitors.bitmap_size_error, visitors_sql.BITMAP_SIZE_ERROR),
    (visitors.running_visitors, visitors_sql.RUNNING_VISITORS),
    (visitors.unique_visitors_late_loss, visitors_sql.UNIQUE_VISITORS_LATE_LOSS),
    (visitors.visitor_retention, visitors_sql.VISITOR_RETENTION),
    (visitors.traffic_rollup, visitors_sql.TRAFFIC_ROLLUP),
    (visitors.visitor_bitmap_merge, visitors_sql.BITMAP_VISITORS_BY_GRAIN),
    (visitors.unique_visitors_job, visitors_sql.UNIQUE_VISITORS_FROM_LINES),
    (visitors.bitmap_visitors_job, visitors_sql.RUNNING_VISITORS_FROM_LINES),
    (visitors.stream_sliding_visitors, visitors_sql.SLIDING_VISITORS),
    (totals.running_sum, totals_sql.RUNNING_SUM),
    (totals.running_sum_job, totals_sql.RUNNING_TOTALS),
    (totals.stream_key_totals, totals_sql.KEY_TOTALS),
    (ads.ad_clicks_tagged, ads_sql.AD_CLICKS_TAGGED),
    (ads.ad_clicks_capped, ads_sql.AD_CLICKS_CAPPED),
    (ads.ad_blacklist_warnings, ads_sql.AD_BLACKLIST_WARNINGS),
    (ads.ad_clicks_by_province, ads_sql.AD_CLICKS_BY_PROVINCE),
    (ads.ad_warnings_by_arrival_day, ads_sql.AD_WARNINGS_BY_ARRIVAL_DAY),
    (ads.ad_cap_sweep, ads_sql.AD_CAP_SWEEP),
    (ads.hot_ads_per_province, ads_sql.HOT_ADS_PER_PROVINCE),
    (ads.ad_click_attribution, ads_sql.AD_CLICK_ATTRIBUTION),
    (ads.ad_statistics_job, ads_sql.AD_CLICKS_BY_PROVINCE_FROM_LINES),
    (ads.ad_daily_billing_job, ads_sql.AD_DAILY_BILLING),
    (ads.ad_blacklist_job, ads_sql.AD_WARNINGS_FROM_LINES),
    (logins.login_fail_pairs, logins_sql.LOGIN_FAIL_PAIRS),
    (logins.login_next_failure, logins_sql.LOGIN_NEXT_FAILURE),
    (logins.login_fail_then_successes, logins_sql.LOGIN_FAIL_THEN_SUCCESSES),
    (logins.login_fail_not_next, logins_sql.LOGIN_FAIL_NOT_NEXT),
    (logins.login_fail_runs, logins_sql.LOGIN_FAIL_RUNS),
    (logins.login_fail_sequence, logins_sql.LOGIN_FAIL_SEQUENCE),
    (logins.login_spray_by_ip, logins_sql.LOGIN_SPRAY_BY_IP),
    (logins.login_takeover_alerts, logins_sql.LOGIN_TAKEOVER_ALERTS),
    (logins.daily_user_risk, logins_sql.DAILY_USER_RISK),
    (logins.login_fail_job, logins_sql.QUICK_FAIL_PAIRS_FROM_LINES),
    (logins.login_sequence_job, logins_sql.LOGIN_FAIL_SEQUENCE_FROM_LINES),
    (logins.stream_login_lockouts, logins_sql.LOGIN_LOCKOUTS),
    (audiences.audience_intersect, audiences_sql.AUDIENCE_INTERSECT),
    (audiences.audience_except, audiences_sql.AUDIENCE_EXCEPT),
    (audiences.audience_union, audiences_sql.AUDIENCE_UNION),
    (audiences.audience_members, audiences_sql.AUDIENCE_MEMBERS),
    (audiences.category_audience_overlap, audiences_sql.CATEGORY_AUDIENCE_OVERLAP),
    (journeys.user_sessions, journeys_sql.USER_SESSIONS),
    (journeys.next_viewed_items, journeys_sql.NEXT_VIEWED_ITEMS),
    (journeys.items_bought_together, journeys_sql.ITEMS_BOUGHT_TOGETHER),
    (journeys.page_visits_job, journeys_sql.PAGE_VISITS),
    (journeys.view_cart_buy_funnel, journeys_sql.VIEW_CART_BUY_FUNNEL),
    (journeys.stream_abandoned_carts, journeys_sql.ABANDONED_CARTS),
    (journeys.stream_clicks_after_view, journeys_sql.CLICKS_AFTER_VIEW),
    (delays.watermark_delay_tradeoff, delays_sql.WATERMARK_DELAY_TRADEOFF),
    (networks.login_attack_clusters, networks_sql.LOGIN_ATTACK_CLUSTERS),
    (networks.click_farm_core, networks_sql.CLICK_FARM_CORE),
    (networks.page_click_depth, networks_sql.PAGE_CLICK_DEPTH),
]


@pytest.mark.parametrize("shop", ["small", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, shops, shop, query, sql):
    result = query(spark, shops[shop])
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(result))
    assert_matches_sql(result, shops[shop], sql)
