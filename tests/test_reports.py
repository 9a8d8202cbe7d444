"""The attribution join and the reports on hand-built inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import EDGE_EVENTS, EDGE_LEDGER, clickstream, ledger
from touchline.operators import reports as R
from touchline.operators.attribution import (
    attribute_purchases,
    attribute_purchases_sql,
    unattributed_purchases,
)
from touchline.operators.sessions import sessionize
from touchline.sources.ledger import read_purchases


@pytest.fixture(scope="module")
def edge_projection(spark):
    sessions = sessionize(clickstream(spark, EDGE_EVENTS))
    return attribute_purchases(sessions, read_purchases(ledger(spark, EDGE_LEDGER))).cache()


def test_reports_over_attributed_purchases(spark):
    # Made-up rows: two campaigns with a channel tie in one, and unconfirmed payments.
    columns = (
        "purchaseId string, sessionId string, campaignId string, channelId string, "
        "billingCost decimal(10,2), isConfirmed boolean"
    )
    rows = [
        ("k1", "s1", "garden", "radio", Decimal("14.25"), True),
        ("k2", "s2", "garden", "poster", Decimal("3.50"), True),
        ("k3", "s3", "garden", None, Decimal("80.00"), None),
        ("k4", "s4", "kitchen", "radio", Decimal("6.10"), True),
        ("k5", "s5", "kitchen", "leaflet", Decimal("250.00"), False),
        ("k6", "s6", "kitchen", "radio", Decimal("0.40"), False),
        ("k7", "s7", None, None, Decimal("-2.00"), True),
    ]
    projection = spark.createDataFrame(rows, columns)
    revenue = [("garden", Decimal("17.75")), ("kitchen", Decimal("6.10")), (None, Decimal("-2.00"))]
    leaders = [(None, None), ("garden", "poster"), ("kitchen", "radio")]
    assert [tuple(r) for r in R.top_campaigns(projection).collect()] == revenue
    assert [tuple(r) for r in R.top_campaigns_sql(spark, projection).collect()] == revenue
    assert [tuple(r) for r in R.top_channels(projection).collect()] == leaders
    assert [tuple(r) for r in R.top_channels_sql(spark, projection).collect()] == leaders


def test_edge_projection(edge_projection):
    got = edge_projection.collect()
    assert len(got) == 7
    assert sorted(r.purchaseId for r in got) == ["p1", "p2", "p3", "p3", "p4", "p5", "p6"]


def test_edge_revenue_in_order(edge_projection):
    assert [tuple(r) for r in R.top_campaigns(edge_projection).collect()] == [
        ("spring", Decimal("30.01")),
        (None, Decimal("7.00")),
        ("winter", None),
    ]


def test_edge_top_channels_in_order(spark, edge_projection):
    expected = [(None, "push"), ("fall", "push"), ("spring", "mail"), ("winter", "ads")]
    assert [tuple(r) for r in R.top_channels(edge_projection).collect()] == expected
    assert [tuple(r) for r in R.top_channels_sql(spark, edge_projection).collect()] == expected


def test_sql_forms_equal_api_forms(spark, edge_projection):
    assert R.top_campaigns_sql(spark, edge_projection).collect() == R.top_campaigns(edge_projection).collect()
    sessions = sessionize(clickstream(spark, EDGE_EVENTS))
    purchases = read_purchases(ledger(spark, EDGE_LEDGER))
    via_sql = attribute_purchases_sql(spark, sessions, purchases)
    assert via_sql.columns == [
        "purchaseId", "purchaseTime", "billingCost", "isConfirmed", "sessionId", "campaignId", "channelId",
    ]
    assert sorted(map(str, via_sql.select(*edge_projection.columns).collect())) == sorted(
        map(str, edge_projection.collect())
    )


def test_limits(edge_projection):
    assert R.top_campaigns(edge_projection, limit=1).count() == 1
    assert [r.campaignId for r in R.top_channels(edge_projection, limit=2).collect()] == [None, "fall"]


def test_rank_channels(edge_projection):
    ranked = {(r.campaignId, r.channelId): (r.uniqueSessions, r["rank"]) for r in R.rank_channels(edge_projection).collect()}
    assert ranked[("spring", "mail")] == (2, 1)
    assert ranked[("spring", "ads")] == (1, 2)
    assert ranked[(None, "push")] == (1, 1)
    assert ranked[(None, None)] == (1, 2)


def test_distinct_sessions_change_the_leader(edge_projection):
    got = {r.campaignId: (r.channelId, r.distinctSessions) for r in R.top_channels_distinct_sessions(edge_projection).collect()}
    assert got["spring"] == ("ads", 1)


def test_report_with_top_channel(edge_projection):
    got = [tuple(r) for r in R.campaign_report_with_top_channel(edge_projection).collect()]
    assert got == [
        ("spring", Decimal("30.01"), 3, "mail"),
        (None, Decimal("7.00"), 2, "push"),
        ("fall", None, 1, "push"),
        ("winter", None, 1, "ads"),
    ]


def test_revenue_reconciliation(spark, edge_projection):
    purchases = read_purchases(ledger(spark, EDGE_LEDGER))
    sessions = sessionize(clickstream(spark, EDGE_EVENTS))
    r = R.revenue_reconciliation(
        purchases, edge_projection, unattributed_purchases(purchases, sessions)
    ).collect()[0]
    assert r.attributedRevenue == r.reportRevenue == Decimal("37.01")
    assert r.unattributedRevenue == Decimal("9.00")
    assert r.ledgerRevenue == Decimal("46.01")
