"""Opens before a purchase, and reports on users. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from builders import clickstream, ledger

from touchline.operators import audiences, touches
from touchline.sources.ledger import read_purchases


def opened(user, event, time, campaign):
    attributes = f"{{'campaign_id': '{campaign}', 'channel_id': 'web'}}" if campaign else "{}"
    return (user, event, "app_open", time, attributes)


def bought(user, event, time, purchase):
    return (user, event, "purchase", time, f"{{'purchase_id': '{purchase}'}}")


ROWS = [
    opened("u", "e1", "2025-01-30 10:00:00", None),
    opened("u", "e2", "2025-01-30 11:00:00", "red"),
    opened("u", "e3", "2025-01-31 11:00:00", "red"),
    bought("u", "e4", "2025-02-01 10:00:00", "p1"),
    bought("u", "e5", "2025-02-01 10:05:00", "p2"),
    bought("v", "e6", "2025-01-01 10:00:00", "p3"),
    opened("v", "e7", "2025-01-02 10:00:00", "blue"),
    opened(None, "e8", "2025-01-02 10:00:00", "blue"),
    bought(None, "e9", "2025-01-02 10:00:00", "p4"),
]


@pytest.fixture(scope="module")
def events(spark):
    return clickstream(spark, ROWS)


@pytest.fixture(scope="module")
def purchases(spark):
    when = "2025-02-02 00:00:00"
    rows = [("p1", when, "9.00", True), ("p1", when, "3.00", True), ("p2", when, "5", True)]
    return read_purchases(ledger(spark, [*rows, ("p3", when, "7", True), ("p4", when, "1", False)]))


def test_first_open_is_credited_even_without_ids(events, purchases):
    rows = touches.first_touch_attribution(events, purchases).collect()
    got = sorted((r.purchaseId, r.campaignId or "-", r.channelId or "-") for r in rows)
    none = [("p1", "-", "-"), ("p1", "-", "-"), ("p2", "-", "-"), ("p3", "-", "-")]
    assert got == [*none, ("p4", "blue", "web")]


def test_touch_depth(events):
    rows = {tuple(row) for row in touches.session_touch_depth(events).collect()}
    assert rows == {("red", 3, 1, 1.0), ("blue", 1, 1, 1.0), (None, 0, 2, 1.0)}


def test_days_since_the_credited_open(events, purchases):
    rows = {tuple(row) for row in touches.attribution_lag(events, purchases).collect()}
    # The day from 31 January 11:00 to 1 February 10:00 is not full.
    nothing = Decimal("0.00")
    assert rows == {("red", 0, 1, Decimal("12.00")), ("blue", 0, 1, nothing), (None, None, 2, Decimal("12.00"))}


def test_paths_keep_repeats_and_missing_channels(events, purchases):
    rows = {tuple(r.channelPath): tuple(r)[1:] for r in touches.conversion_paths(events, purchases).collect()}
    assert rows == {
        (None, "web", "web"): (1, Decimal("12.00")),
        ("web",): (1, Decimal("0.00")),
        (): (2, Decimal("12.00")),
    }


def test_search_terms_count_once_per_visit(spark):
    def searched(event, minute, query):
        return ("u", event, "search_product", f"2025-01-01 10:{minute}:00", f'{{"query": "{query}"}}')

    rows = [
        searched("s0", "00", "before any visit"),
        opened("u", "o1", "2025-01-01 10:01:00", "red"),
        searched("s1", "02", " Red\u00a0 \u2003SHOES "),
        searched("s2", "03", "red shoes"),
        searched("s3", "04", "  "),
        searched("s4", "05", "Été"),
        bought("u", "p", "2025-01-01 10:05:00", "p1"),
        searched("s5", "06", "after the purchase"),
        bought("u", "q", "2025-01-01 10:07:00", "p2"),
        opened("u", "o2", "2025-01-01 10:08:00", "red"),
        searched("s6", "09", "red shoes"),
        ("u", "s7", "search_product", "2025-01-01 10:10:00", "[broken"),
    ]
    delivered = clickstream(spark, [*rows, rows[3]]).selectExpr("*", "eventTime as receivedAt", "'f' as sourceFile")
    records = ledger(spark, [("p1", "2025-01-01 10:05:00", "4.00", True), ("p2", "2025-01-01 10:07:00", "9", True)])
    records = records.selectExpr("*", "purchaseTime as recordedAt", "'f' as sourceFile")
    for slice_seconds in (60, 86_400):
        found = audiences.search_keyword_value(delivered, records, slice_seconds).collect()
        assert {tuple(row) for row in found} == {
            ("red shoes", 2, 1, Decimal("4.00")),
            ("été", 1, 1, Decimal("4.00")),
        }


def test_audiences_in_common(spark):
    users = {"u": ["b", "a", "a"], "v": ["a", "b"], "w": ["a"], "x": ["B", "a"], None: ["a", "c"], "y": [None]}
    rows = [opened(u, f"{u}{n}", "2025-01-01 10:00:00", c) for u, cs in users.items() for n, c in enumerate(cs)]
    rows.append(("z", "z0", "app_open", "2025-01-01 10:00:00", "[broken"))
    found = {tuple(row) for row in audiences.campaign_audience_overlap(clickstream(spark, rows)).collect()}
    assert found == {("a", "b", 4, 2, 2, 1.0), ("B", "a", 1, 4, 1, 1.0)}


def test_models_share_out_the_same_total(events, purchases):
    rows = touches.attribution_model_comparison(events, purchases).collect()
    got = {row["campaignId"]: tuple(row)[1:] for row in rows}
    assert got == {
        "red": (Decimal("12.00"), Decimal("0.00"), pytest.approx(8.0)),
        None: (Decimal("12.00"), Decimal("24.00"), pytest.approx(16.0)),
    }


def test_cohorts_start_with_the_first_open(events, purchases):
    rows = {tuple(row) for row in audiences.acquisition_cohorts(events, purchases).collect()}
    january = date(2025, 1, 1)
    assert rows == {
        (january, None, 0, 1, 0, Decimal("0.00")),
        (january, None, 1, 1, 1, Decimal("17.00")),
        (january, "blue", 0, 1, 0, Decimal("0.00")),
    }


def test_cohorts_check_events_of_all_users(spark, purchases):
    bad = clickstream(spark, [*ROWS, (None, "x", "purchase", "2025-01-01 10:00:00", "[")])
    with pytest.raises(Exception, match="sessionize"):
        audiences.acquisition_cohorts(bad, purchases).collect()


def test_scores_over_many_tasks(spark):
    values = [None, None, *range(40), 7, 7, 7, 1000]
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    for value, score in rows.select("v", audiences.fifth_of(rows, rows["v"])).collect():
        smaller = sum((-1 if v is None else v) < (-1 if value is None else value) for v in values)
        assert score == 1 + 5 * smaller // len(values)


def test_reports_of_empty_tables(spark, events, purchases):
    none = events.limit(0)
    for report in (touches.attribution_model_comparison, audiences.acquisition_cohorts):
        assert report(none, purchases).collect() == []
