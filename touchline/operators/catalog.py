"""Campaign catalog operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import APP_OPEN

CATALOG_COLUMNS = (
    "campaignId",
    "campaignName",
    "objective",
    "plannedChannels",
    "startDate",
    "endDate",
    "dailyBudget",
    "updatedAt",
)


def current_campaigns(catalog: DataFrame) -> DataFrame:
    """One row per campaign id: the version with the latest ``updatedAt``.

    Versions with the same id and ``updatedAt`` are copies, so the maximum
    of a struct led by ``updatedAt`` picks the current version whole.
    """
    rest = [c for c in CATALOG_COLUMNS if c not in ("campaignId", "updatedAt")]
    latest = F.max(F.struct("updatedAt", *rest)).alias("v")
    return catalog.groupBy("campaignId").agg(latest).select(
        "campaignId", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.updatedAt").alias("updatedAt")
    )


def unknown_campaign_touches(keyed_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Campaign ids on app opens that the catalog does not know, with usage."""
    opens = keyed_events.where(
        (F.col("eventType") == F.lit(APP_OPEN)) & F.col("campaignId").isNotNull()
    )
    known = catalog.select("campaignId").distinct()
    return (
        opens.join(known, on="campaignId", how="left_anti")
        .groupBy("campaignId")
        .agg(F.count(F.lit(1)).alias("opens"), F.count_distinct("userId").alias("users"))
    )
