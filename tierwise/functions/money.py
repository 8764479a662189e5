"""Monetary amounts stored as doubles with four decimal places, and order-independent sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, rint, when

MONEY_SCALE_FACTOR = 10_000.0  # Fixed-point units per currency unit.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def amount_or_zero(amount: Column) -> Column:
    """Replace null, infinite and NaN amounts with 0."""
    return when(F.abs(amount) < float("inf"), amount).otherwise(0.0)


def round_money(amount: Column) -> Column:
    """Round to four decimal places, with ties rounded toward positive infinity."""
    scaled = amount * MONEY_SCALE_FACTOR + 0.5
    # floor() returns a 64-bit integer, which very large amounts would overflow.
    return (
        when(F.abs(scaled) < _DOUBLE_INTEGRAL_THRESHOLD, floor(scaled)).otherwise(
            scaled
        )
        / MONEY_SCALE_FACTOR
    )


def convert_money(amount: Column, source_rate: Column, target_rate: Column) -> Column:
    """Convert to the target currency. Both rates are quoted per unit of a common base currency."""
    return round_money(amount_or_zero(amount) * target_rate / source_rate)


def to_money_units(amount: Column) -> Column:
    """Scale a four-decimal amount to a whole number of fixed-point units for exact comparisons."""
    return rint(amount * MONEY_SCALE_FACTOR)


def money_sum(amount: Column | str, weight: Column | str | None = None) -> Column:
    """Sum four-decimal amounts exactly, optionally multiplied by ``weight``; 0 if there are none.

    A plain floating-point sum depends on row order, which would break ties between customers
    nondeterministically. Whole currency units and ten-thousandths are therefore summed separately
    as whole numbers. This is exact up to 9e15 currency units, the precision limit of the double
    result itself. It cannot overflow and is much faster than decimal arithmetic.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    whole_units = rint(amount)
    parts = [whole_units, to_money_units(amount - whole_units)]
    if weight is not None:
        parts = [
            part * (col(weight) if isinstance(weight, str) else weight)
            for part in parts
        ]
    return coalesce(
        (F.sum(parts[0]) * MONEY_SCALE_FACTOR + F.sum(parts[1])) / MONEY_SCALE_FACTOR,
        lit(0.0),
    )
