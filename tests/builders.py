"""Small input tables that the tests build row by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CLICKSTREAM_SCHEMA = (
    "userId string, eventId string, eventType string, eventTime timestamp, attributes string"
)
LEDGER_SCHEMA = (
    "purchaseId string, purchaseTime timestamp, billingCost string, isConfirmed boolean"
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def clickstream(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(u, e, t, ts(w) if w else None, a) for (u, e, t, w, a) in rows], CLICKSTREAM_SCHEMA
    )


def ledger(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(p, ts(w) if w else None, c, k) for (p, w, c, k) in rows], LEDGER_SCHEMA
    )


# Edge cases of the session rules; users, ids and amounts are made up for the tests.
EDGE_EVENTS = [
    ("a", "e01", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'old', 'channel_id': 'mail'}"),
    ("a", "e02", "app_close", "2024-03-01 09:01:00", None),
    ("a", "e03", "app_open", "2024-03-01 09:02:00", "{'campaign_id': 'spring', 'channel_id': 'ads'}"),
    ("a", "e04", "purchase", "2024-03-01 09:03:00", "{'purchase_id': 'p1'}"),
    ("a", "e05", "purchase", "2024-03-01 09:04:00", "{'purchase_id': 'p2'}"),
    ("a", "e06", "app_open", "2024-03-01 09:05:00", "{'campaign_id': 'old', 'channel_id': 'mail'}"),
    ("a", "e07", "app_open", "2024-03-01 09:06:00", "{'campaign_id': 'tail', 'channel_id': 'push'}"),
    ("b", "e10", "purchase", "2024-04-01 09:00:00", "{'purchase_id': 'p3'}"),
    ("b", "e09", "app_close", "2024-03-01 09:01:00", None),
    ("b", "e08", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'spring', 'channel_id': 'mail'}"),
    ("c", "e11", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'old', 'channel_id': 'mail'}"),
    ("c", "e12", "app_open", "2024-03-01 09:01:00", "{'channel_id': 'push'}"),
    ("c", "e13", "purchase", "2024-03-01 09:02:00", "{'purchase_id': 'p4'}"),
    ("d", "e14", "search_product", "2024-03-01 09:00:00", None),
    ("d", "e15", "PURCHASE", "2024-03-01 09:01:00", "{'purchase_id': 'p9'}"),
    ("e", "e16", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'fall', 'channel_id': 'ads'}"),
    ("e", "e17", "purchase", "2024-03-01 09:01:00", "{'campaign_id': 'ignored'}"),
    (None, "e18", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'fall', 'channel_id': 'push'}"),
    (None, "e19", "purchase", "2024-03-01 09:01:00", "{'purchase_id': 'p5'}"),
    ("f", "e21", "app_open", "2024-03-01 09:00:00", "{'campaign_id': 'winter', 'channel_id': 'ads'}"),
    ("f", "e20", "purchase", "2024-03-01 09:00:00", "{'purchase_id': 'p6'}"),
]

EDGE_LEDGER = [
    ("p1", "2024-03-01 09:03:00", "20.005", True),
    ("p2", "2024-03-01 09:04:00", "7.00", True),
    ("p3", "2024-04-01 09:00:00", "5.00", True),
    ("p3", "2024-04-01 09:00:00", "5.00", True),
    ("p4", "2024-03-01 09:02:00", "3.00", None),
    ("p5", "2024-03-01 09:01:00", "50.00", False),
    ("p6", "2024-03-01 09:00:00", "100000000.00", True),
    ("p9", "2024-03-01 09:01:00", "9.00", True),
]
