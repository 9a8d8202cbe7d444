"""Stored tables: overwrite, upsert, exactly-once loading and incremental refresh."""

from __future__ import annotations

import os

import pytest

from builders import EDGE_EVENTS, EDGE_LEDGER, clickstream, ledger
from touchline.operators.attribution import attribute_purchases
from touchline.operators.sessions import sessionize
from touchline.plans import refresh
from touchline.schemas import MissingColumnError
from touchline.sources import tables
from touchline.sources.ledger import read_purchases


def _records(spark, rows):
    """Ledger records with bookkeeping columns; values are made up for the test."""
    return spark.createDataFrame(
        rows,
        "purchaseId string, purchaseTime timestamp, billingCost string, isConfirmed boolean, "
        "recordedAt timestamp, sourceFile string",
    )


def test_refresh_twice_replaces_the_projection(spark, scratch_dir):
    events = clickstream(spark, EDGE_EVENTS)
    records = ledger(spark, EDGE_LEDGER)
    path = os.path.join(scratch_dir, "projection")
    refresh.refresh_projection(events, records, path)
    refresh.refresh_projection(events, records, path)
    assert refresh.read_projection(spark, path).count() == 7
    typed = refresh.typed_projection(spark, path)
    assert typed.columns[:4] == ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]


def test_typed_projection_names_a_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "broken")
    spark.createDataFrame([("p", "s")], "purchaseId string, sessionId string").write.parquet(path)
    with pytest.raises(MissingColumnError, match="billingCost"):
        refresh.typed_projection(spark, path)


def _t(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text)


class Stop(Exception):
    pass
