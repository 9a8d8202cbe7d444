"""Session rules on hand-built events, and the properties that must hold."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from builders import EDGE_EVENTS, clickstream
from touchline.operators import sessions as S


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def rows(df):
    return sorted(tuple(r) for r in df.collect()) if df is not None else []


def key(r):
    return tuple((x is None, str(x)) for x in r)


EDGE_SESSIONS = [
    (md5("1:a"), "p1", "spring", "ads"),
    (md5("2:a"), "p2", None, None),
    (None, None, "tail", "push"),
    (md5("1:b"), "p3", "spring", "mail"),
    (md5("1:c"), "p4", None, "push"),
    (md5("1:e"), None, "fall", "ads"),
    (md5("1"), "p5", "fall", "push"),
    (md5("1:f"), "p6", "winter", "ads"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return clickstream(spark, EDGE_EVENTS)


def test_edge_sessions(edge):
    got = sorted(map(tuple, S.sessionize(edge).collect()), key=key)
    assert got == sorted(EDGE_SESSIONS, key=key)


@pytest.mark.parametrize("slice_seconds", [1, 60, 3600, 86_400 * 400])
def test_slice_width_does_not_change_sessions(edge, slice_seconds):
    got = sorted(map(tuple, S.sessionize(edge, slice_seconds).collect()), key=key)
    assert got == sorted(EDGE_SESSIONS, key=key)


def test_input_order_and_partitioning_do_not_matter(spark, edge):
    shuffled = edge.repartition(5, F.rand(7)).orderBy(F.rand(3))
    got = sorted(map(tuple, S.sessionize(shuffled).collect()), key=key)
    assert got == sorted(EDGE_SESSIONS, key=key)


def test_ignored_event_types_do_not_matter(spark, edge):
    noise = clickstream(
        spark,
        [
            ("a", "n1", "app_close", "2024-03-01 09:03:30", None),
            ("b", "n2", "search_product", "2024-03-01 09:00:00", "{'query': 'x'}"),
            ("c", "n3", "App_Open", "2024-03-01 09:01:30", "{'campaign_id': 'x'}"),
            ("c", "n4", "view_product_details", "2024-03-01 09:01:40", "{'product_id': "),
        ],
    )
    got = sorted(map(tuple, S.sessionize(edge.unionByName(noise)).collect()), key=key)
    assert got == sorted(EDGE_SESSIONS, key=key)


def test_closing_the_app_or_a_pause_ends_no_session(spark):
    open_ = "{'campaign_id': 'lamps', 'channel_id': 'radio'}"
    events = [
        ("mira", "m3", "purchase", "2025-06-11 07:30:00", "{'purchase_id': 'k8'}"),
        ("mira", "m1", "app_open", "2025-06-02 21:15:00", open_),
        ("mira", "m2", "app_close", "2025-06-02 21:16:00", None),
        ("mira", "m4", "purchase", "2025-06-11 07:31:00", "{'purchase_id': 'k9'}"),
    ]
    got = sorted(map(tuple, S.sessionize(clickstream(spark, events)).collect()), key=key)
    expected = [(md5("1:mira"), "k8", "lamps", "radio"), (md5("2:mira"), "k9", None, None)]
    assert got == sorted(expected, key=key)


def test_session_boundaries_and_last_touch(edge):
    seq = {r.eventId: r.seq for r in S.session_boundaries(edge).collect()}
    assert seq["e01"] == seq["e03"] == seq["e04"] == 1
    assert seq["e05"] == 2 and seq["e06"] == seq["e07"] == 3
    assert seq["e21"] == 1 and seq["e20"] == 1
    assert "e15" not in seq and "e02" not in seq
    touch = {r.eventId: (r.purchaseId, r.campaignId, r.channelId) for r in S.last_touch(edge).collect()}
    assert touch["e04"] == ("p1", "spring", "ads")
    assert touch["e05"] == ("p2", None, None)
    assert touch["e13"] == ("p4", None, "push")
    assert touch["e17"] == (None, "fall", "ads")


def test_assign_session_ids(edge):
    got = sorted((r.userId or "", r.seq, r.sessionId) for r in S.assign_session_ids(edge).collect())
    assert ("a", 2, md5("2:a")) in got
    assert ("", 1, md5("1")) in got
    assert len(got) == len({g[2] for g in got}) == 7


def test_repeated_purchase_rows_take_consecutive_places(spark):
    rows_ = [
        ("u", "o1", "app_open", "2024-01-01 10:00:00", "{'campaign_id': 'c', 'channel_id': 'x'}"),
        ("u", "p1", "purchase", "2024-01-01 10:01:00", "{'purchase_id': 'p'}"),
        ("u", "p1", "purchase", "2024-01-01 10:01:00", "{'purchase_id': 'p'}"),
    ]
    got = sorted(map(tuple, S.sessionize(clickstream(spark, rows_)).collect()), key=key)
    assert got == sorted([(md5("1:u"), "p", "c", "x"), (md5("2:u"), "p", None, None)], key=key)


def test_nested_and_flattened_forms_agree(spark, edge):
    extra = clickstream(spark, [("g", "x1", "app_close", "2024-03-01 09:00:00", None)])
    events = edge.unionByName(extra)
    nested = {r.userId: r.sessionParams for r in S.user_sessions_nested(events).collect()}
    assert nested["g"] == [] and nested["d"] == []
    assert [m["purchaseId"] for m in nested["a"]] == ["p1", "p2", None]
    flat = S.session_columns(S.explode_sessions(S.user_sessions_nested(events)))
    assert sorted(map(tuple, flat.collect()), key=key) == sorted(EDGE_SESSIONS, key=key)


def test_session_maps_need_no_grouping(edge):
    flat = S.session_columns(S.session_maps(edge))
    assert sorted(map(tuple, flat.collect()), key=key) == sorted(EDGE_SESSIONS, key=key)


def test_events_without_a_time_come_first(spark):
    rows_ = [
        ("u", "o1", "app_open", "1969-01-01 10:00:00", "{'campaign_id': 'c'}"),
        ("u", "p1", "purchase", None, "{'purchase_id': 'p'}"),
    ]
    got = {r.eventId: r.seq for r in S.session_boundaries(clickstream(spark, rows_)).collect()}
    assert got == {"p1": 1, "o1": 2}


def test_session_count_audit(edge):
    r = S.session_count_audit(edge).collect()[0]
    assert (r.purchaseEvents, r.tailUsers, r.sessionRows, r.consistent) == (7, 1, 8, True)


@pytest.mark.parametrize(
    "bad_row",
    [
        ("z", "x1", "search_product", None, None),
        ("z", "x2", "app_open", "2024-03-01 09:00:00", None),
        ("z", "x3", "purchase", "2024-03-01 09:00:00", "{'purchase_id': 'p"),
        ("z", "x4", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'c'} junk"),
    ],
)
def test_sessionize_fails_on_unreadable_rows(spark, edge, bad_row):
    events = edge.unionByName(clickstream(spark, [bad_row]))
    with pytest.raises(Exception, match="sessionize"):
        S.sessionize(events).collect()


def test_bad_rows_of_other_types_are_fine(spark, edge):
    events = edge.unionByName(
        clickstream(spark, [("z", "x5", "view_product_details", "2024-03-01 09:00:00", "{'product_id': ")])
    )
    assert S.sessionize(events).count() == len(EDGE_SESSIONS)


def test_sessionize_plan_stays_in_the_jvm(edge):
    plan = S.sessionize(edge)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
