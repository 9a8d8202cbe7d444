"""Approximate aggregates against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from frames import duckdb_rows
from touchline.operators import reference_sql as ref
from touchline.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_campaign_reach(spark, tables_dir):
    got = {r.campaignId: r for r in jobs.approx_campaign_reach(spark, tables_dir).collect()}
    _, exact = duckdb_rows(
        tables_dir,
        "WITH " + ref.KEYED_EVENTS_CTE + """
        SELECT campaignId, count(*), count(DISTINCT userId) FROM keyed
        WHERE eventType = 'app_open' AND campaignId IS NOT NULL GROUP BY campaignId""",
    )
    assert set(got) == {c for c, _, _ in exact}
    for campaign, opens, users in exact:
        assert got[campaign].opens == opens
        assert abs(got[campaign].approxUsers - users) <= round(0.05 * users)


def test_unique_sessions_by_channel(spark, tables_dir):
    got = {
        (r.campaignId, r.channelId): r.approxSessions
        for r in jobs.approx_unique_sessions_by_channel(spark, tables_dir).collect()
    }
    _, exact = duckdb_rows(
        tables_dir,
        ref.ATTRIBUTE_PURCHASES_SQL.replace(
            "SELECT * FROM projection",
            "SELECT campaignId, channelId, count(DISTINCT sessionId) FROM projection GROUP BY ALL",
        ),
    )
    assert set(got) == {(c, h) for c, h, _ in exact}
    for campaign, channel, n in exact:
        assert abs(got[(campaign, channel)] - n) <= round(0.05 * n)


def test_billing_quantiles(spark, tables_dir):
    got = {r.campaignId: r for r in jobs.approx_billing_quantiles(spark, tables_dir).collect()}
    _, costs = duckdb_rows(
        tables_dir,
        ref.ATTRIBUTE_PURCHASES_SQL.replace(
            "SELECT * FROM projection",
            "SELECT campaignId, list(CAST(billingCost AS DOUBLE) ORDER BY billingCost) FROM projection"
            " WHERE isConfirmed AND billingCost IS NOT NULL GROUP BY campaignId",
        ),
    )
    assert set(got) == {c for c, _ in costs}
    for campaign, values in costs:
        n = len(values)
        row = got[campaign]
        assert row.purchases == n
        slack = math.ceil(0.01 * n)
        for q, value in ((0.5, row.p50Cost), (0.9, row.p90Cost)):
            exact_pos = math.ceil(q * n)
            allowed = {values[p - 1] for p in range(max(1, exact_pos - slack), min(n, exact_pos + slack) + 1)}
            assert value in allowed
