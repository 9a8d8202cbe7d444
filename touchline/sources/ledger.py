"""The purchase ledger: typed purchases and the current version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.money import normalize_billing_cost
from touchline.schemas import PURCHASE_RECORD, hold_to_record, require_columns

LEDGER_COLUMNS = ("purchaseId", "purchaseTime", "billingCost", "isConfirmed")


def read_purchases(ledger: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows with declared types and the cost normalized to cents.

    Every row is kept, repeats and corrections included; of the ledger's
    bookkeeping columns only those in ``keep`` are returned, before the others.
    """
    require_columns(ledger, LEDGER_COLUMNS)
    return ledger.select(
        *keep,
        F.col("purchaseId").cast("string").alias("purchaseId"),
        F.col("purchaseTime").cast("timestamp").alias("purchaseTime"),
        normalize_billing_cost(F.col("billingCost").cast("string")).alias("billingCost"),
        F.col("isConfirmed").cast("boolean").alias("isConfirmed"),
    )


def typed_purchases(ledger: DataFrame) -> DataFrame:
    """Purchases held to the purchase record; fails naming a missing column."""
    require_columns(ledger, LEDGER_COLUMNS)
    return hold_to_record(read_purchases(ledger), PURCHASE_RECORD)


def latest_ledger_versions(ledger: DataFrame, keep_source: bool = False) -> DataFrame:
    """One current record per purchase id; null ids drop.

    The current record has the latest ``recordedAt``; ties go to a confirmed
    record over an unconfirmed one over one with unknown status, then to the
    larger normalized cost (null last), then to the larger ``sourceFile``.
    The maximum of a struct in that order picks it in one aggregate, which
    combines map-side before the shuffle on purchase id. ``keep_source``
    also returns the record's ``sourceFile``, which later merges need.
    """
    require_columns(ledger, (*LEDGER_COLUMNS, "recordedAt", "sourceFile"))
    status_rank = (
        F.when(F.col("isConfirmed"), F.lit(2))
        .when(~F.col("isConfirmed"), F.lit(1))
        .otherwise(F.lit(0))
    )
    cost = normalize_billing_cost(F.col("billingCost").cast("string"))
    current = F.max(
        F.struct(
            F.col("recordedAt").alias("recordedAt"),
            status_rank.alias("statusRank"),
            cost.alias("billingCost"),
            F.col("sourceFile").alias("sourceFile"),
            F.col("purchaseTime").alias("purchaseTime"),
            F.col("isConfirmed").alias("isConfirmed"),
        )
    ).alias("c")
    return (
        ledger.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(current)
        .select(
            "purchaseId",
            F.col("c.purchaseTime").alias("purchaseTime"),
            F.col("c.billingCost").alias("billingCost"),
            F.col("c.isConfirmed").alias("isConfirmed"),
            F.col("c.recordedAt").alias("recordedAt"),
            *([F.col("c.sourceFile").alias("sourceFile")] if keep_source else []),
        )
    )
