"""Loading the input tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table. Reads declare the
column types of each table; Catalyst prunes the columns and pushes the
filters of each query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline.schemas import require_columns

CLICKSTREAM = "app_clickstream"
SHARD_LINES = "clickstream_shard_lines"
LEDGER = "purchase_ledger"
CAMPAIGN_CATALOG = "campaign_catalog"
CHANNEL_CATALOG = "channel_catalog"


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, kind) for name, kind in pairs])


# Declared column types of the input tables; reads bind by these names and
# types rather than trusting whatever a file says.
SCHEMAS = {
    CLICKSTREAM: _fields(
        ("eventId", StringType()),
        ("userId", StringType()),
        ("eventType", StringType()),
        ("eventTime", TimestampType()),
        ("attributes", StringType()),
        ("receivedAt", TimestampType()),
        ("sourceFile", StringType()),
    ),
    SHARD_LINES: _fields(
        ("sourceFile", StringType()), ("lineNo", LongType()), ("line", StringType())
    ),
    LEDGER: _fields(
        ("purchaseId", StringType()),
        ("purchaseTime", TimestampType()),
        ("billingCost", StringType()),
        ("isConfirmed", BooleanType()),
        ("recordedAt", TimestampType()),
        ("sourceFile", StringType()),
    ),
    CAMPAIGN_CATALOG: _fields(
        ("campaignId", StringType()),
        ("campaignName", StringType()),
        ("objective", StringType()),
        ("plannedChannels", ArrayType(StringType())),
        ("startDate", DateType()),
        ("endDate", DateType()),
        ("dailyBudget", DecimalType(12, 2)),
        ("updatedAt", TimestampType()),
    ),
    CHANNEL_CATALOG: _fields(
        ("channelId", StringType()),
        ("channelName", StringType()),
        ("channelKind", StringType()),
        ("isPaid", BooleanType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table with its declared types; fails naming a declared column the files lack."""
    path = table_path(tables_dir, name)
    found = spark.read.parquet(path)
    if name not in SCHEMAS:
        return found
    # A read with a declared schema would fill a missing column with nulls.
    require_columns(found, SCHEMAS[name].names)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded clickstream: one row per delivered event."""
    return read_table(spark, tables_dir, CLICKSTREAM)


def shard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of the newest, not yet loaded, clickstream shards.

    A file has each line number once; copies of a row are left out.
    """
    lines = read_table(spark, tables_dir, SHARD_LINES)
    return lines.groupBy("sourceFile", "lineNo").agg(F.min("line").alias("line"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing ledger, one row per record."""
    return read_table(spark, tables_dir, LEDGER)


def campaign_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CAMPAIGN_CATALOG)


def channel_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANNEL_CATALOG)
