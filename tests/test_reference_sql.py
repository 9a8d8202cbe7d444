"""Every batch query against its DuckDB reference SQL on the given tables."""

from __future__ import annotations

import pytest

from frames import as_multiset, duckdb_rows, normalize
from touchline.operators import reference_sql as ref
from touchline.plans import jobs

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.read_clickstream, ref.READ_CLICKSTREAM_SQL, False),
    (jobs.clickstream_quarantine, ref.CLICKSTREAM_QUARANTINE_SQL, False),
    (jobs.shard_load_audit, ref.SHARD_LOAD_AUDIT_SQL, False),
    (jobs.read_purchases, ref.READ_PURCHASES_SQL, False),
    (jobs.typed_purchases, ref.READ_PURCHASES_SQL, False),
    (jobs.attribution_events, ref.ATTRIBUTION_EVENTS_SQL, False),
    (jobs.extract_attribution_keys, ref.EXTRACT_ATTRIBUTION_KEYS_SQL, False),
    (jobs.clickstream_dedup, ref.CLICKSTREAM_DEDUP_SQL, False),
    (jobs.session_boundaries, ref.SESSION_BOUNDARIES_SQL, False),
    (jobs.last_touch, ref.LAST_TOUCH_SQL, False),
    (jobs.assign_session_ids, ref.ASSIGN_SESSION_IDS_SQL, False),
    (jobs.sessionize, ref.SESSIONIZE_SQL, False),
    (jobs.session_columns, ref.SESSIONIZE_SQL, False),
    (jobs.session_count_audit, ref.SESSION_COUNT_AUDIT_SQL, False),
    (jobs.attribute_purchases, ref.ATTRIBUTE_PURCHASES_SQL, False),
    (jobs.attribute_purchases_sql, ref.ATTRIBUTE_PURCHASES_RECORD_ORDER_SQL, False),
    (jobs.confirmed_purchases, ref.CONFIRMED_PURCHASES_SQL, False),
    (jobs.campaign_revenue, ref.CAMPAIGN_REVENUE_SQL, False),
    (jobs.top_campaigns, ref.TOP_CAMPAIGNS_SQL, True),
    (jobs.top_campaigns_sql, ref.TOP_CAMPAIGNS_SQL, True),
    (jobs.channel_session_counts, ref.CHANNEL_SESSION_COUNTS_SQL, False),
    (jobs.rank_channels, ref.RANK_CHANNELS_SQL, False),
    (jobs.top_channels, ref.TOP_CHANNELS_SQL, True),
    (jobs.top_channels_sql, ref.TOP_CHANNELS_SQL, True),
    (jobs.top_channels_distinct_sessions, ref.TOP_CHANNELS_DISTINCT_SESSIONS_SQL, True),
    (jobs.campaign_channel_revenue, ref.CAMPAIGN_CHANNEL_REVENUE_SQL, False),
    (jobs.channel_revenue, ref.CHANNEL_REVENUE_SQL, True),
    (jobs.daily_campaign_revenue, ref.DAILY_CAMPAIGN_REVENUE_SQL, False),
    (jobs.campaign_report_with_top_channel, ref.CAMPAIGN_REPORT_WITH_TOP_CHANNEL_SQL, True),
    (jobs.campaign_report_enriched, ref.CAMPAIGN_REPORT_ENRICHED_SQL, True),
    (jobs.unattributed_purchases, ref.UNATTRIBUTED_PURCHASES_SQL, False),
    (jobs.orphan_purchase_events, ref.ORPHAN_PURCHASE_EVENTS_SQL, False),
    (jobs.revenue_reconciliation, ref.REVENUE_RECONCILIATION_SQL, False),
    (jobs.unknown_campaign_touches, ref.UNKNOWN_CAMPAIGN_TOUCHES_SQL, False),
    (jobs.campaign_catalog_current, ref.CAMPAIGN_CATALOG_CURRENT_SQL, False),
    (jobs.refresh_projection, ref.ATTRIBUTE_PURCHASES_SQL, False),
    (jobs.typed_projection, ref.ATTRIBUTE_PURCHASES_RECORD_ORDER_SQL, False),
    (jobs.top10_campaigns, ref.TOP10_CAMPAIGNS_SQL, True),
    (jobs.first25_channels, ref.FIRST25_CHANNELS_SQL, True),
    (jobs.refresh_and_report, ref.REFRESH_AND_REPORT_SQL, False),
    (jobs.ledger_latest_version, ref.LEDGER_LATEST_VERSION_SQL, False),
    (jobs.projection_ledger_upsert, ref.PROJECTION_LEDGER_UPSERT_SQL, False),
    (jobs.top_campaigns_current_status, ref.TOP_CAMPAIGNS_CURRENT_STATUS_SQL, True),
    (jobs.ingest_new_shards, ref.INGEST_NEW_SHARDS_SQL, False),
    (jobs.incremental_projection_refresh, ref.INCREMENTAL_PROJECTION_REFRESH_SQL, False),
    (jobs.planned_channel_compliance, ref.PLANNED_CHANNEL_COMPLIANCE_SQL, False),
    (jobs.campaign_daily_roas, ref.CAMPAIGN_DAILY_ROAS_SQL, False),
    (jobs.first_touch_attribution, ref.FIRST_TOUCH_ATTRIBUTION_SQL, False),
    (jobs.session_touch_depth, ref.SESSION_TOUCH_DEPTH_SQL, False),
    (jobs.attribution_model_comparison, ref.ATTRIBUTION_MODEL_COMPARISON_SQL, False),
    (jobs.attribution_lag, ref.ATTRIBUTION_LAG_SQL, False),
    (jobs.conversion_paths, ref.CONVERSION_PATHS_SQL, False),
    (jobs.campaign_audience_overlap, ref.CAMPAIGN_AUDIENCE_OVERLAP_SQL, False),
    (jobs.search_keyword_value, ref.SEARCH_KEYWORD_VALUE_SQL, False),
    (jobs.campaign_open_funnel, ref.CAMPAIGN_OPEN_FUNNEL_SQL, False),
    (jobs.acquisition_cohorts, ref.ACQUISITION_COHORTS_SQL, False),
    (jobs.customer_rfm_scores, ref.CUSTOMER_RFM_SCORES_SQL, False),
    (jobs.revenue_restatement, ref.REVENUE_RESTATEMENT_SQL, False),
]


@pytest.mark.parametrize("query, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, tiny, query, sql, ordered):
    df = query(spark, tiny)
    got = df.collect()
    cols, expected = duckdb_rows(tiny, sql)
    assert df.columns == cols
    assert as_multiset(got) == as_multiset(expected)
    if ordered:
        assert normalize(got) == normalize(expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        (jobs.sessionize, ref.SESSIONIZE_SQL),
        (jobs.top_campaigns, ref.TOP_CAMPAIGNS_SQL),
        (jobs.top_channels, ref.TOP_CHANNELS_SQL),
    ],
    ids=["sessionize", "top_campaigns", "top_channels"],
)
def test_headline_queries_at_larger_scale(spark, small, query, sql):
    cols, expected = duckdb_rows(small, sql)
    assert as_multiset(query(spark, small).collect()) == as_multiset(expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        (jobs.read_clickstream, ref.READ_CLICKSTREAM_SQL),
        (jobs.clickstream_quarantine, ref.CLICKSTREAM_QUARANTINE_SQL),
        (jobs.shard_load_audit, ref.SHARD_LOAD_AUDIT_SQL),
        (jobs.read_purchases, ref.READ_PURCHASES_SQL),
        (jobs.clickstream_dedup, ref.CLICKSTREAM_DEDUP_SQL),
        (jobs.campaign_catalog_current, ref.CAMPAIGN_CATALOG_CURRENT_SQL),
    ],
    ids=["read_clickstream", "quarantine", "audit", "read_purchases", "dedup", "catalog"],
)
def test_dirty_copy(spark, odd, query, sql):
    cols, expected = duckdb_rows(odd, sql)
    assert as_multiset(query(spark, odd).collect()) == as_multiset(expected)


def test_sessionize_rejects_the_dirty_copy(spark, odd):
    with pytest.raises(Exception, match="sessionize"):
        jobs.sessionize(spark, odd).collect()
