"""Monetary arithmetic. Amounts remain exact decimals and are rounded once, in the final step."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tieout.schemas import CENTS, TOTAL

CENT = Decimal("0.01")


def fill_missing(value: Column | str, fallback: Column | int | str = 0) -> Column:
    """Replace nulls with ``fallback``, which can be a constant or a column."""
    return coalesce(value, lit(fallback))


def magnitude(amount: Column | str) -> Column:
    """Return the absolute value of the amount, treating null as 0."""
    return F.abs(fill_missing(amount))


def round_money(amount: Column | str) -> Column:
    """Round the amount to cents (half away from zero), treating null as 0."""
    return F.round(fill_missing(amount), 2).cast(CENTS)


def magnitude_difference(ledger: Column | str, holdings: Column | str) -> Column:
    """Return ``|ledger| - |holdings|``, rounded to cents.

    Absolute values are compared because ledger credits are negative.
    """
    return round_money(magnitude(ledger) - magnitude(holdings))


def exact_total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amount over rows matching ``where`` without rounding, or return 0 if none match."""
    return _total(amount, where).cast(TOTAL)


def cents_total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum like :func:`exact_total`, for amounts that are already rounded to cents."""
    return _total(amount, where).cast(CENTS)


def _total(amount: Column | str, where: Column | None) -> Column:
    amount = col(amount) if isinstance(amount, str) else amount
    return fill_missing(F.sum(amount if where is None else when(where, amount)))
