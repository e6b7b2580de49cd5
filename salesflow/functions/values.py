"""Predicates on raw text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain quantity: ASCII digits only, at least 1. A plain price: digits, optionally '.' and one or
# two digits. No signs, spaces, currency symbols or thousands separators.
PLAIN_QUANTITY_PATTERN = r"^0*[1-9][0-9]*\z"
PLAIN_PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def is_plain_quantity(c: Column) -> Column:
    """True when the text is a whole number of at least 1, written with digits only."""
    return c.rlike(PLAIN_QUANTITY_PATTERN)


def is_plain_price(c: Column) -> Column:
    """True when the text is a price written as digits with at most two decimals."""
    return c.rlike(PLAIN_PRICE_PATTERN)


def exact_total(counted: Column, value: Column, kind: str) -> Column:
    """Aggregate: the sum of ``value`` over rows where ``counted`` is true, as ``kind``; 0 without any.

    NULL when a counted value is NULL because it was too long to read, or when the sum does not fit,
    so that one absurd number neither stops a report nor is left out of it silently.
    """
    total = F.when(F.count_if(counted) == 0, F.lit(0)).when(
        F.count_if(counted & value.isNull()) == 0, F.try_sum(F.when(counted, value))
    )
    return total.try_cast(kind)
