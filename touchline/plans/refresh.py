"""Batch jobs that store tables: sessions, purchases and the projection.

The projection is the one materialization the reports share: it is
recomputed in full from the raw clickstream and ledger, written as Parquet
over any earlier copy, and both reports then read the stored copy. Reading it
back also cuts the lineage, so the reports do not sessionize again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.attribution import attribute_purchases
from touchline.operators.reports import revenue_order, top_campaigns, top_channels
from touchline.operators.sessions import events_released, sessionize
from touchline.schemas import PROJECTION_COLUMNS, PROJECTION_RECORD, hold_to_record
from touchline.sources.ledger import read_purchases
from touchline.sources.store import overwrite_parquet

TOP_CAMPAIGNS_LIMIT = 10
TOP_CHANNELS_LIMIT = 25


def write_sessions(events: DataFrame, path: str) -> None:
    """Sessionize the clickstream and replace the sessions table at ``path``."""
    with events_released():
        overwrite_parquet(sessionize(events), path)


def write_purchases(ledger: DataFrame, path: str) -> None:
    """Replace the purchases table at ``path`` with the typed, normalized ledger."""
    overwrite_parquet(read_purchases(ledger), path)


def build_projection(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sessions joined with typed purchases: the attribution projection."""
    return attribute_purchases(sessionize(events), read_purchases(ledger))


def refresh_projection(events: DataFrame, ledger: DataFrame, path: str) -> None:
    """Recompute the projection from the raw inputs and replace the stored copy.

    Fails, leaving no new projection, when sessionizing rejects the input.
    """
    with events_released():
        overwrite_parquet(build_projection(events, ledger), path)


def read_projection(spark: SparkSession, path: str) -> DataFrame:
    """The stored projection in its seven columns."""
    return spark.read.parquet(path).select(*PROJECTION_COLUMNS)


def typed_projection(spark: SparkSession, path: str) -> DataFrame:
    """The stored projection held to the projection record's columns and order."""
    return hold_to_record(spark.read.parquet(path), PROJECTION_RECORD)


def top10_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """The ten highest-revenue campaigns of the stored projection."""
    return top_campaigns(read_projection(spark, path), TOP_CAMPAIGNS_LIMIT)


def first25_channels(spark: SparkSession, path: str) -> DataFrame:
    """The first 25 rows, by campaign id, of the stored projection's channel report."""
    return top_channels(read_projection(spark, path), TOP_CHANNELS_LIMIT)


def refresh_and_report(
    spark: SparkSession, events: DataFrame, ledger: DataFrame, path: str
) -> DataFrame:
    """Refresh the stored projection, then both limited reports from the stored copy.

    Returns one table: rows of report ``campaigns`` (top ten by revenue) and
    ``channels`` (first 25 by campaign id), each with its 1-based position.
    The positions are numbered over the at most 35 already-limited rows.
    """
    refresh_projection(events, ledger, path)
    campaigns = top10_campaigns(spark, path).select(
        F.lit("campaigns").alias("report"),
        F.row_number().over(Window.orderBy(*revenue_order())).alias("position"),
        "campaignId",
        F.lit(None).cast("string").alias("channelId"),
        "confirmedRevenue",
    )
    channels = first25_channels(spark, path).select(
        F.lit("channels").alias("report"),
        F.row_number().over(Window.orderBy(F.asc_nulls_first("campaignId"))).alias("position"),
        "campaignId",
        "channelId",
        F.lit(None).cast("decimal(20,2)").alias("confirmedRevenue"),
    )
    return campaigns.unionByName(channels)
