"""Normalization of ledger amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is held as decimal(10,2): eight integer digits and cents.
COST_TYPE = DecimalType(10, 2)

# A plain decimal numeral: optional sign, digits, optional point and digits.
PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def normalize_billing_cost(text: Column | str) -> Column:
    """Ledger cost text to ``decimal(10,2)``.

    Surrounding spaces are ignored. Anything but a plain numeral (empty,
    words, ``12,99``, ``$15.00``, exponents) gives null. The value is rounded
    half away from zero to cents; when the rounded value needs more than
    eight integer digits the result is null rather than an error.
    """
    if isinstance(text, str):
        text = F.col(text)
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMERAL), trimmed.try_cast(COST_TYPE))
