"""Column layouts of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw clickstream event, as the app reports it.
CLICKSTREAM_COLUMNS = ("userId", "eventId", "eventType", "eventTime", "attributes")

# Event types that take part in attribution, spelled exactly.
APP_OPEN = "app_open"
PURCHASE = "purchase"

EVENT_RECORD = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

PURCHASE_RECORD = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DecimalType(10, 2)),
        StructField("isConfirmed", BooleanType()),
    ]
)

SESSION_COLUMNS = ("sessionId", "purchaseId", "campaignId", "channelId")

# Column order of the stored projection (the DataFrame form of the join).
PROJECTION_COLUMNS = (
    "purchaseId",
    "sessionId",
    "campaignId",
    "channelId",
    "purchaseTime",
    "billingCost",
    "isConfirmed",
)

PROJECTION_RECORD = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", DecimalType(10, 2)),
        StructField("isConfirmed", BooleanType()),
        StructField("sessionId", StringType()),
        StructField("campaignId", StringType()),
        StructField("channelId", StringType()),
    ]
)

REVENUE_TYPE = DecimalType(20, 2)


class MissingColumnError(ValueError):
    """A table lacks a column its record schema requires."""


def require_columns(df: DataFrame, names) -> None:
    """Raise ``MissingColumnError`` naming every absent column."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError("missing required column(s): " + ", ".join(missing))


def hold_to_record(df: DataFrame, record: StructType) -> DataFrame:
    """Select exactly the record's columns, in its order and types.

    Unlike ``DataFrame.to``, a missing column is an error that names it
    rather than a column of nulls. Extra columns are dropped.
    """
    require_columns(df, [f.name for f in record.fields])
    return df.select(*[f.name for f in record.fields]).to(record)
