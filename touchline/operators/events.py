"""Row-level operators over clickstream events.

All of these are narrow transformations (no shuffle), except
``dedupe_events``, which groups by event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.attributes import (
    CAMPAIGN_KEY,
    CHANNEL_KEY,
    PURCHASE_KEY,
    attribute,
    keys_of,
    parse_attribution_keys,
    parse_attributes,
)
from touchline.schemas import (
    APP_OPEN,
    CLICKSTREAM_COLUMNS,
    EVENT_RECORD,
    PURCHASE,
    hold_to_record,
    require_columns,
)

ATTRIBUTION_TYPES = (APP_OPEN, PURCHASE)


def is_attribution_event(event_type: F.Column | None = None) -> F.Column:
    """True for event types spelled exactly ``app_open`` or ``purchase``."""
    et = F.col("eventType") if event_type is None else event_type
    return et.isin(*ATTRIBUTION_TYPES)


def attribution_events(events: DataFrame) -> DataFrame:
    """Keep app opens and purchases; other types and other spellings drop.

    The five event columns pass unchanged, attributes as text.
    """
    return events.where(is_attribution_event()).select(
        "userId", "eventId", "eventType", "eventTime", "attributes"
    )


def with_parsed_attributes(events: DataFrame) -> DataFrame:
    """Every event with ``attributes`` parsed into a string map."""
    return events.select(
        "eventId", "eventType", parse_attributes("attributes").alias("attributes")
    )


def extract_keys(parsed: F.Column, event_type: F.Column) -> dict[str, F.Column]:
    """Campaign and channel of an open, purchase id of a purchase.

    Keys on the other event kind are ignored; values are kept exactly.
    """
    is_open = event_type == F.lit(APP_OPEN)
    is_purchase = event_type == F.lit(PURCHASE)
    return {
        "campaignId": F.when(is_open, attribute(parsed, CAMPAIGN_KEY)),
        "channelId": F.when(is_open, attribute(parsed, CHANNEL_KEY)),
        "purchaseId": F.when(is_purchase, attribute(parsed, PURCHASE_KEY)),
    }


def extract_attribution_keys(events: DataFrame) -> DataFrame:
    """Attribution events with their campaign, channel and purchase ids."""
    staged = events.where(is_attribution_event()).select(
        "userId",
        "eventId",
        "eventType",
        "eventTime",
        keys_of(parse_attribution_keys("attributes")).alias("_attrs"),
    )
    keys = extract_keys(F.col("_attrs"), F.col("eventType"))
    return staged.select(
        "userId",
        "eventId",
        "eventType",
        "eventTime",
        keys["campaignId"].alias("campaignId"),
        keys["channelId"].alias("channelId"),
        keys["purchaseId"].alias("purchaseId"),
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Events held to the event record: five columns, attributes as a map.

    Fails naming any of the five columns that is missing.
    """
    require_columns(events, CLICKSTREAM_COLUMNS)
    return hold_to_record(
        events.withColumn("attributes", parse_attributes("attributes")), EVENT_RECORD
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest delivered copy.

    Ties on ``receivedAt`` go to the smallest ``sourceFile``, then the
    smallest userId, eventType, eventTime and attributes, nulls first. The
    minimum of a struct gives exactly that order. It needs its rows sorted by
    event id, so they are first divided by it: a task then sorts one small part
    instead of all that it reads from a file.
    """
    kept = F.min(
        F.struct(
            "receivedAt", "sourceFile", "userId", "eventType", "eventTime", "attributes"
        )
    ).alias("k")
    return events.repartition("eventId").groupBy("eventId").agg(kept).select(
        "eventId",
        "k.userId",
        "k.eventType",
        "k.eventTime",
        "k.attributes",
        "k.receivedAt",
        "k.sourceFile",
    )
