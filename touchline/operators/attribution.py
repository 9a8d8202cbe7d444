"""Crediting ledger purchases to app sessions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import PROJECTION_COLUMNS, PURCHASE

ATTRIBUTE_PURCHASES_SQL = (Path(__file__).with_name("attribute_purchases.sql")).read_text()


def attribute_purchases(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Inner equi-join of sessions and typed purchases on ``purchaseId``.

    Null and unmatched ids drop out; repeated ids on either side multiply.
    Both sides grow with the data, so no side is forced to broadcast:
    adaptive execution picks a broadcast from runtime sizes when one side is
    small and splits skewed keys otherwise.
    """
    return sessions.select("sessionId", "purchaseId", "campaignId", "channelId").join(
        purchases.select("purchaseId", "purchaseTime", "billingCost", "isConfirmed"),
        on="purchaseId",
        how="inner",
    ).select(*PROJECTION_COLUMNS)


def attribute_purchases_sql(
    spark: SparkSession, sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """The same join as SQL text over the views ``sessions`` and ``purchases``.

    Returns the record column order: purchaseId, purchaseTime, billingCost,
    isConfirmed, sessionId, campaignId, channelId.
    """
    sessions.createOrReplaceTempView("sessions")
    purchases.createOrReplaceTempView("purchases")
    return spark.sql(ATTRIBUTE_PURCHASES_SQL)


def confirmed_purchases(projection: DataFrame) -> DataFrame:
    """Projection rows whose payment is confirmed; false and null drop."""
    return projection.where(F.col("isConfirmed"))


def unattributed_purchases(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Typed ledger rows whose purchase id is null or closes no session.

    A left anti join: the null-id rows are added back explicitly because an
    anti join on a null key keeps them only by accident of the join type.
    """
    claimed = sessions.where(F.col("purchaseId").isNotNull()).select("purchaseId")
    with_id = purchases.where(F.col("purchaseId").isNotNull()).join(
        claimed, on="purchaseId", how="left_anti"
    )
    return with_id.unionByName(purchases.where(F.col("purchaseId").isNull())).select(
        "purchaseId", "purchaseTime", "billingCost", "isConfirmed"
    )


def orphan_purchase_events(keyed_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Purchase events (with extracted ids) that have no ledger record.

    An anti join keeps events without an id, as null equals nothing. They all
    share that key, so a hash of the event, zero for all others, spreads them.
    """
    purchases = keyed_events.where(F.col("eventType") == F.lit(PURCHASE)).withColumn(
        "_spread", F.when(F.col("purchaseId").isNull(), F.xxhash64("userId", "eventId")).otherwise(0)
    )
    known = ledger.where(F.col("purchaseId").isNotNull()).select(
        "purchaseId", F.lit(0).cast("long").alias("_spread")
    )
    return purchases.join(known, on=["purchaseId", "_spread"], how="left_anti").select(
        "userId", "eventId", "eventTime", "purchaseId"
    )
