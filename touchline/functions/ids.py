"""Deterministic session identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_id(seq: Column, user_id: Column) -> Column:
    """Lower-case hex MD5 of ``'<seq>:<userId>'``, or of ``'<seq>'`` for the null user.

    ``seq`` is the 1-based number of the session within its user. The id is
    the same on every run over the same input, and a retried task computes
    the same value, unlike a random UUID.
    """
    n = seq.cast("string")
    return F.when(user_id.isNull(), F.md5(n)).otherwise(
        F.md5(F.concat(n, F.lit(":"), user_id))
    )
