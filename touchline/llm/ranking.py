"""The k-th largest value of a column, without a sort or a task that holds k rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4096


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting in ever finer ranges.

    ``rows`` is read a few times; give it stored. With fewer than ``k`` rows
    it is the smallest value.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        step = (high - low) / PARTS
        if low + step == low:
            break
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(PARTS - 1))
        counts = (
            rows.where(F.col(column).between(low, high))
            .groupBy(part.alias("part"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        )
        for row in sorted(counts.collect(), key=lambda row: -row["part"]):  # at most PARTS rows
            low, high = row["low"], row["high"]
            if above + row["n"] >= k:
                break
            above += row["n"]
        else:
            return low
    return low
