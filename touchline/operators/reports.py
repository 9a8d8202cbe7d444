"""Reports over the attribution projection.

Every report is a grouped aggregate, so Spark combines map-side before it
shuffles: the shuffled volume is bounded by the number of groups (campaigns,
channels, days), not by the number of purchases, and a hot group such as the
null campaign costs one partial row per task.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.times import utc_date
from touchline.operators.attribution import confirmed_purchases
from touchline.schemas import REVENUE_TYPE

_HERE = Path(__file__).parent
TOP_CAMPAIGNS_SQL = (_HERE / "top_campaigns.sql").read_text()
TOP_CHANNELS_SQL = (_HERE / "top_channels.sql").read_text()

def revenue_order() -> list[Column]:
    """Revenue descending (nulls last), then campaign id ascending, null first."""
    return [F.desc_nulls_last("confirmedRevenue"), F.asc_nulls_first("campaignId")]


def _revenue(cost: Column | str = "billingCost") -> Column:
    return F.sum(cost).cast(REVENUE_TYPE).alias("confirmedRevenue")


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def campaign_revenue(projection: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign (the null campaign included), unordered."""
    return confirmed_purchases(projection).groupBy("campaignId").agg(_revenue())


def top_campaigns(projection: DataFrame, limit: int | None = None) -> DataFrame:
    """Campaigns ranked by confirmed revenue; ``limit`` keeps the first rows."""
    return _limited(campaign_revenue(projection).orderBy(*revenue_order()), limit)


def top_campaigns_sql(
    spark: SparkSession, projection: DataFrame, limit: int | None = None
) -> DataFrame:
    """The revenue ranking as SQL text over the view ``projections``."""
    projection.createOrReplaceTempView("projections")
    return _limited(spark.sql(TOP_CAMPAIGNS_SQL), limit)


def channel_session_counts(projection: DataFrame) -> DataFrame:
    """Projection rows with a session id per campaign and channel.

    Despite the column name this is a row count, not a distinct count, and
    confirmation is ignored.
    """
    return projection.groupBy("campaignId", "channelId").agg(
        F.count("sessionId").alias("uniqueSessions")
    )


def rank_channels(projection: DataFrame) -> DataFrame:
    """Channels numbered within each campaign by session count.

    Ties go to the smaller channel id, the null channel last. The window runs
    over the aggregated pairs, at most one row per campaign and channel.
    """
    w = Window.partitionBy("campaignId").orderBy(
        F.desc("uniqueSessions"), F.asc_nulls_last("channelId")
    )
    return channel_session_counts(projection).select(
        "campaignId", "channelId", "uniqueSessions", F.row_number().over(w).alias("rank")
    )


def _leading_channel(counts: DataFrame, count_col: str) -> DataFrame:
    """The channel with the highest count per campaign, ties to the smallest id.

    The minimum of ``(-count, channel is null, channel)`` encodes the tie
    rule, so the pick is a plain aggregate rather than a sort per campaign.
    """
    pick = F.min(
        F.struct(
            (-F.col(count_col)).alias("negCount"),
            F.col("channelId").isNull().alias("nullChannel"),
            F.col("channelId").alias("channelId"),
        )
    ).alias("p")
    return counts.groupBy("campaignId").agg(pick).select(
        "campaignId",
        F.col("p.channelId").alias("channelId"),
        (-F.col("p.negCount")).alias(count_col),
    )


def top_channels(projection: DataFrame, limit: int | None = None) -> DataFrame:
    """The leading channel of every campaign, ordered by campaign id (null first)."""
    lead = _leading_channel(channel_session_counts(projection), "uniqueSessions")
    return _limited(
        lead.select("campaignId", "channelId").orderBy(F.asc_nulls_first("campaignId")), limit
    )


def top_channels_sql(
    spark: SparkSession, projection: DataFrame, limit: int | None = None
) -> DataFrame:
    """The leading-channel report as SQL text over the view ``projections``."""
    projection.createOrReplaceTempView("projections")
    return _limited(spark.sql(TOP_CHANNELS_SQL), limit)


def top_channels_distinct_sessions(projection: DataFrame) -> DataFrame:
    """Leading channel per campaign by distinct non-null session ids."""
    counts = projection.groupBy("campaignId", "channelId").agg(
        F.count_distinct("sessionId").alias("distinctSessions")
    )
    return _leading_channel(counts, "distinctSessions").orderBy(
        F.asc_nulls_first("campaignId")
    )


def campaign_channel_revenue(projection: DataFrame) -> DataFrame:
    """Confirmed purchases and revenue per campaign and channel pair."""
    return confirmed_purchases(projection).groupBy("campaignId", "channelId").agg(
        F.count(F.lit(1)).alias("purchases"), _revenue()
    )


def channel_revenue(projection: DataFrame, channel_catalog: DataFrame) -> DataFrame:
    """Confirmed revenue per channel, labelled with the catalog's channel kind.

    Channel ids compare exactly. The catalog is joined after aggregation, so
    the join sees one row per channel.
    """
    per_channel = confirmed_purchases(projection).groupBy("channelId").agg(
        F.count(F.lit(1)).alias("purchases"), _revenue()
    )
    kinds = channel_catalog.select("channelId", "channelKind")
    return (
        per_channel.join(kinds, on="channelId", how="left")
        .select("channelId", "channelKind", "purchases", "confirmedRevenue")
        .orderBy(F.desc_nulls_last("confirmedRevenue"), F.asc_nulls_first("channelId"))
    )


def daily_campaign_revenue(projection: DataFrame) -> DataFrame:
    """Confirmed purchases and revenue per campaign and UTC billing day."""
    return (
        confirmed_purchases(projection)
        .groupBy("campaignId", utc_date("purchaseTime").alias("purchaseDate"))
        .agg(F.count(F.lit(1)).alias("purchases"), _revenue())
    )


def campaign_report_with_top_channel(projection: DataFrame) -> DataFrame:
    """Revenue, matched purchases and leading channel of each campaign.

    One pass of aggregation per (campaign, channel) feeds all three: the
    per-pair partial sums roll up to the campaign, so the projection is
    scanned and shuffled once.
    """
    pairs = projection.groupBy("campaignId", "channelId").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count("sessionId").alias("uniqueSessions"),
        F.sum(F.when(F.col("isConfirmed"), F.col("billingCost"))).alias("revenue"),
        F.count_if(F.col("isConfirmed")).alias("confirmedRows"),
    )
    pick = F.min(
        F.struct(
            (-F.col("uniqueSessions")).alias("negCount"),
            F.col("channelId").isNull().alias("nullChannel"),
            F.col("channelId").alias("channelId"),
        )
    )
    per_campaign = pairs.groupBy("campaignId").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("confirmedRevenue"),
        F.sum("matched").cast("long").alias("matchedPurchases"),
        pick.alias("p"),
    )
    return per_campaign.select(
        "campaignId",
        "confirmedRevenue",
        "matchedPurchases",
        F.col("p.channelId").alias("topChannel"),
    ).orderBy(*revenue_order())


def campaign_report_enriched(
    projection: DataFrame, current_catalog: DataFrame
) -> DataFrame:
    """The revenue ranking with each campaign's current catalog name and objective.

    Ids match exactly; ``inCatalog`` is false when nothing matches. The
    catalog is joined to the aggregated report, one row per campaign.
    """
    labels = current_catalog.select(
        "campaignId", "campaignName", "objective", F.lit(True).alias("_known")
    )
    return (
        campaign_revenue(projection)
        .join(labels, on="campaignId", how="left")
        .select(
            "campaignId",
            "campaignName",
            "objective",
            "confirmedRevenue",
            F.coalesce(F.col("_known"), F.lit(False)).alias("inCatalog"),
        )
        .orderBy(*revenue_order())
    )


def revenue_reconciliation(
    purchases: DataFrame, projection: DataFrame, unattributed: DataFrame
) -> DataFrame:
    """Confirmed revenue in the ledger, the projection, unattributed rows and the report.

    The four sums are one global aggregate over tagged amounts, each 0 when
    there is nothing to add.
    """
    wide = "decimal(38,2)"
    amounts = (
        purchases.where(F.col("isConfirmed"))
        .select(F.lit("ledger").alias("t"), F.col("billingCost").cast(wide).alias("v"))
        .unionByName(
            confirmed_purchases(projection).select(
                F.lit("attributed").alias("t"), F.col("billingCost").cast(wide).alias("v")
            )
        )
        .unionByName(
            unattributed.where(F.col("isConfirmed")).select(
                F.lit("unattributed").alias("t"), F.col("billingCost").cast(wide).alias("v")
            )
        )
        .unionByName(
            campaign_revenue(projection).select(
                F.lit("report").alias("t"), F.col("confirmedRevenue").cast(wide).alias("v")
            )
        )
    )

    def total(tag: str, name: str) -> Column:
        s = F.sum(F.when(F.col("t") == tag, F.col("v")))
        return F.coalesce(s, F.lit(0)).cast(wide).alias(name)

    return amounts.agg(
        total("ledger", "ledgerRevenue"),
        total("attributed", "attributedRevenue"),
        total("unattributed", "unattributedRevenue"),
        total("report", "reportRevenue"),
    )


def planned_channel_compliance(projection: DataFrame, current_catalog: DataFrame) -> DataFrame:
    """How many of each catalogued campaign's purchases came through a booked channel.

    One row per campaign of the current catalog with at least one projection
    row (confirmed or not): ``purchases`` counts its projection rows,
    ``plannedPurchases`` those whose channel id is in the campaign's
    ``plannedChannels`` (ids compare exactly; a null channel is never
    planned), ``plannedShare`` their ratio. The projection is aggregated to
    (campaign, channel) pairs before the catalog is joined.
    """
    pairs = projection.groupBy("campaignId", "channelId").agg(F.count(F.lit(1)).alias("n"))
    plans = current_catalog.select("campaignId", "plannedChannels")
    joined = pairs.join(plans, on="campaignId", how="inner")
    planned = F.coalesce(F.array_contains("plannedChannels", F.col("channelId")), F.lit(False))
    per_campaign = joined.groupBy("campaignId").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.sum(F.when(planned, F.col("n")).otherwise(F.lit(0))).cast("long").alias("plannedPurchases"),
    )
    return per_campaign.select(
        "campaignId",
        "purchases",
        "plannedPurchases",
        (F.col("plannedPurchases") / F.col("purchases")).alias("plannedShare"),
    )


def campaign_daily_roas(projection: DataFrame, current_catalog: DataFrame) -> DataFrame:
    """Confirmed revenue per catalogued campaign and UTC billing day against its budget.

    One row per row of the daily revenue report whose campaign is in the
    current catalog. ``roas`` is revenue divided by ``dailyBudget`` (null
    when the budget is null or zero); ``inFlight`` says whether the day lies
    within the campaign's start and end dates (an open end never closes).
    """
    daily = daily_campaign_revenue(projection)
    catalog = current_catalog.select("campaignId", "dailyBudget", "startDate", "endDate")
    joined = daily.join(catalog, on="campaignId", how="inner")
    budget = F.col("dailyBudget")
    in_flight = (F.col("purchaseDate") >= F.col("startDate")) & (
        F.col("endDate").isNull() | (F.col("purchaseDate") <= F.col("endDate"))
    )
    return joined.select(
        "campaignId",
        "purchaseDate",
        "confirmedRevenue",
        "dailyBudget",
        F.when(budget != 0, F.col("confirmedRevenue").cast("double") / budget.cast("double")).alias(
            "roas"
        ),
        F.coalesce(in_flight, F.lit(False)).alias("inFlight"),
    )


def revenue_restatement(
    reported: DataFrame, current: DataFrame, close: datetime
) -> DataFrame:
    """Per campaign: revenue up to ``close`` as reported then, as known now, and the change.

    Both inputs are projections with each purchase's status and cost at the
    time. Campaigns of either one appear.
    """

    def confirmed(projection: DataFrame, column: str) -> DataFrame:
        other = {"reported": "current", "current": "reported"}[column]
        return (
            confirmed_purchases(projection)
            .where(F.col("purchaseTime") < F.lit(close))
            .select("campaignId", F.col("billingCost").alias(column))
            .withColumn(other, F.lit(None).cast("decimal(10,2)"))
        )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(REVENUE_TYPE)

    sums = (
        confirmed(reported, "reported")
        .unionByName(confirmed(current, "current"))
        .groupBy("campaignId")
        .agg(total("reported").alias("reportedRevenue"), total("current").alias("currentRevenue"))
    )
    change = F.col("currentRevenue") - F.col("reportedRevenue")
    return sums.withColumn("restatement", change.cast(REVENUE_TYPE))
