"""Approximate aggregates for large scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable partial aggregates: each task keeps a fixed-size
sketch per group and only sketches cross the shuffle, so a hot group costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.attribution import confirmed_purchases
from touchline.schemas import APP_OPEN

# Relative standard deviation of the distinct-count sketches: 1%, so that
# estimates stay well within a 5% error band.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error of about 1/10000 of a group.
QUANTILE_ACCURACY = 10000


def approx_campaign_reach(keyed_events: DataFrame) -> DataFrame:
    """Exact opens and estimated distinct users per campaign of app opens."""
    opens = keyed_events.where(
        (F.col("eventType") == F.lit(APP_OPEN)) & F.col("campaignId").isNotNull()
    )
    return opens.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("opens"),
        F.approx_count_distinct("userId", DISTINCT_RSD).alias("approxUsers"),
    )


def approx_unique_sessions_by_channel(projection: DataFrame) -> DataFrame:
    """Estimated distinct session ids per campaign and channel pair."""
    return projection.groupBy("campaignId", "channelId").agg(
        F.approx_count_distinct("sessionId", DISTINCT_RSD).alias("approxSessions")
    )


def approx_billing_quantiles(projection: DataFrame) -> DataFrame:
    """Exact count and estimated median and 90th percentile of confirmed cost."""
    rows = confirmed_purchases(projection).where(F.col("billingCost").isNotNull())
    q = F.percentile_approx(
        F.col("billingCost").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return rows.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("_q")
    ).select(
        "campaignId",
        "purchases",
        F.col("_q")[0].alias("p50Cost"),
        F.col("_q")[1].alias("p90Cost"),
    )
