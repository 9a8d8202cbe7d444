"""Sessionize against a brute-force model of the session rules on random events."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import CLICKSTREAM_SCHEMA
from touchline.operators.sessions import sessionize

USERS = [None, "u1", "u2", "u3"]
TYPES = ["app_open", "purchase", "app_close", "search_product", "APP_OPEN", " purchase"]
IDS = [None, "c1", "c2", "C1", " c1"]


def _attrs(kind, campaign, channel, purchase, quote):
    obj = {}
    if kind.strip().lower() in ("app_open",):
        if campaign is not None:
            obj["campaign_id"] = campaign
        if channel is not None:
            obj["channel_id"] = channel
    else:
        if purchase is not None:
            obj["purchase_id"] = purchase
    text = json.dumps(obj)
    return text.replace('"', "'") if quote else text


event = st.tuples(
    st.sampled_from(USERS),
    st.integers(0, 9),
    st.sampled_from(TYPES),
    st.integers(0, 40),
    st.sampled_from(IDS),
    st.sampled_from([None, "push", "sms"]),
    st.sampled_from([None, "p1", "p2", "p3"]),
    st.booleans(),
)


def _rows(draws):
    base = dt.datetime(2026, 3, 1)
    rows = []
    for user, eid, kind, minute, campaign, channel, purchase, quote in draws:
        rows.append(
            (
                user,
                f"e{eid}",
                kind,
                base + dt.timedelta(minutes=minute * 37),
                _attrs(kind, campaign, channel, purchase, quote),
            )
        )
    return rows


def brute_force(rows):
    """The session rules, one user at a time, in plain Python."""
    out = []
    users = {r[0] for r in rows}
    for user in users:
        evs = []
        for u, eid, kind, when, attrs in rows:
            if u != user or kind not in ("app_open", "purchase"):
                continue
            a = json.loads(attrs.replace("'", '"'))
            is_open = kind == "app_open"
            c = a.get("campaign_id") if is_open else None
            h = a.get("channel_id") if is_open else None
            p = a.get("purchase_id") if not is_open else None
            evs.append((when, not is_open, eid, c, h, p))
        key = lambda e: tuple((x is not None, x) if not isinstance(x, (dt.datetime, bool)) else (True, x) for x in e)
        evs.sort(key=key)
        n = 0
        prev = None
        for e in evs:
            when, is_purchase, eid, c, h, p = e
            if is_purchase:
                n += 1
                sid = hashlib.md5((f"{n}:{user}" if user is not None else f"{n}").encode()).hexdigest()
                touch = (prev[3], prev[4]) if prev is not None and not prev[1] else (None, None)
                out.append((sid, p, touch[0], touch[1]))
            prev = e
        if evs and not evs[-1][1]:
            out.append((None, None, evs[-1][3], evs[-1][4]))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=30), st.sampled_from([60, 3600, 86_400]))
def test_sessionize_matches_brute_force(spark, draws, slice_seconds):
    rows = _rows(draws)
    df = spark.createDataFrame(rows, CLICKSTREAM_SCHEMA)
    got = sorted(
        (tuple(r) for r in sessionize(df, slice_seconds).collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == brute_force(rows)
