"""Every app open that led to a purchase, not only the last one.

The attribution projection credits a purchase to the last open of its
session. These operators look at all opens of the session, to compare that
choice with others and to show how many opens a purchase takes. They build
on the same ordered scan as ``sessionize``, so sessions are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ids import session_id
from touchline.operators.attribution import attribute_purchases, confirmed_purchases
from touchline.operators.sessions import counted_events, sequence_events
from touchline.schemas import REVENUE_TYPE

# One session: its user and its number within the user.
SESSION = ["userId", "seq"]


def _open() -> Column:
    """An open in the order of events; null for a purchase."""
    return F.when(~F.col("isPurchase"), F.struct("eventTime", "eventId", "campaignId", "channelId"))


def purchase_sessions(events: DataFrame) -> DataFrame:
    """One row per purchase-closed session: ``touches``, ``firstOpen``, ``lastOpen`` and ``boughtAt``.

    An aggregate with a map-side combine: a session with very many opens
    sends one row per task.
    """
    sessions = sequence_events(counted_events(events)).groupBy(*SESSION).agg(
        F.max("isPurchase").alias("closed"),
        F.max("purchaseId").alias("purchaseId"),
        F.count_if(~F.col("isPurchase")).alias("touches"),
        F.max(F.when(F.col("isPurchase"), F.col("eventTime"))).alias("boughtAt"),
        F.min(_open()).alias("firstOpen"),
        F.max(_open()).alias("lastOpen"),
    )
    return sessions.where("closed").drop("closed")


def first_touch_attribution(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """The attribution projection, credited to the first open of each session."""
    sessions = purchase_sessions(events).select(
        session_id(F.col("seq"), F.col("userId")).alias("sessionId"),
        "purchaseId",
        "firstOpen.campaignId",
        "firstOpen.channelId",
    )
    return attribute_purchases(sessions, purchases)


def _confirmed_costs(purchases: DataFrame) -> DataFrame:
    """Confirmed ``cost`` per purchase id, all its ledger rows together."""
    return (
        confirmed_purchases(purchases)
        .where(F.col("billingCost").isNotNull())
        .groupBy("purchaseId")
        .agg(F.sum("billingCost").alias("cost"))
    )


def _earned(sessions: DataFrame, purchases: DataFrame, *by: str) -> DataFrame:
    """Purchases and confirmed revenue of the ``sessions`` per value of ``by``."""
    return (
        sessions.join(_confirmed_costs(purchases), "purchaseId", "left")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast(REVENUE_TYPE).alias("confirmedRevenue"),
        )
    )


def attribution_lag(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per campaign, how many whole days lay between its open and the purchase credited to it.

    Purchases without an open have no campaign and no days.
    """
    waited = F.unix_micros("boughtAt") - F.unix_micros("lastOpen.eventTime")
    sessions = purchase_sessions(events).select(
        "purchaseId",
        F.col("lastOpen.campaignId").alias("campaignId"),
        F.floor(waited / F.lit(86_400_000_000)).cast("long").alias("daysSinceOpen"),
    )
    return _earned(sessions, purchases, "campaignId", "daysSinceOpen")


def conversion_paths(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and confirmed revenue per sequence of channels that led to them.

    A path has every open of its session, so the longest session must fit in
    one row of the result.
    """
    # Opens without a channel stay in the path; only the purchase itself is left out.
    opened = F.when(~F.col("isPurchase"), F.struct("eventTime", "eventId", "channelId"))
    sessions = (
        sequence_events(counted_events(events))
        .groupBy(*SESSION)
        .agg(
            F.max("isPurchase").alias("closed"),
            F.max("purchaseId").alias("purchaseId"),
            F.sort_array(F.collect_list(opened)).alias("opens"),
        )
        .where("closed")
        .select("purchaseId", F.col("opens.channelId").alias("channelPath"))
    )
    return _earned(sessions, purchases, "channelPath")


def session_touch_depth(events: DataFrame) -> DataFrame:
    """Per campaign of the last open: how many sessions took how many opens to a purchase."""
    depths = (
        purchase_sessions(events)
        .groupBy(F.col("lastOpen.campaignId").alias("campaignId"), "touches")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    campaign = Window.partitionBy("campaignId")
    up_to_here = F.sum("sessions").over(campaign.orderBy("touches"))
    return depths.withColumn("cumulativeShare", up_to_here / F.sum("sessions").over(campaign))


def attribution_model_comparison(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign by last open, first open, and all opens in equal parts.

    Opens are counted per session and campaign before anything is joined, so
    the rows that move are as many as the campaigns a session touched.
    """
    touched = sequence_events(counted_events(events)).groupBy(*SESSION, "campaignId").agg(
        F.count_if(~F.col("isPurchase")).alias("opens"),
        F.max("purchaseId").alias("purchaseId"),
        F.min(_open()).alias("first"),
        F.max(_open()).alias("last"),
    )
    session = Window.partitionBy(*SESSION)
    shares = touched.select(
        "campaignId",
        "opens",
        F.sum("opens").over(session).alias("touches"),
        F.max("purchaseId").over(session).alias("purchaseId"),
        F.col("first").eqNullSafe(F.min("first").over(session)).alias("isFirst"),
        F.col("last").eqNullSafe(F.max("last").over(session)).alias("isLast"),
    ).where("opens > 0 or touches = 0")  # the purchase itself counts only where nothing was opened
    part = F.when(F.col("touches") == 0, 1.0).otherwise(F.col("opens") / F.col("touches"))

    def credited(wins: str) -> Column:
        cost = F.when(F.col(wins), F.col("cost"))
        return F.coalesce(F.sum(cost), F.lit(0)).cast(REVENUE_TYPE)

    return (
        shares.join(_confirmed_costs(purchases), "purchaseId")
        .groupBy("campaignId")
        .agg(
            credited("isLast").alias("lastTouchRevenue"),
            credited("isFirst").alias("firstTouchRevenue"),
            F.sum(F.col("cost").cast("double") * part).alias("linearRevenue"),
        )
    )
