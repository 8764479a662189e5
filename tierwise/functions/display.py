"""Percentages and locale-independent number formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    try_divide,
    try_multiply,
)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(try_multiply(lit(100.0), part), total)


def format_percent(percentage: Column, decimals: int) -> Column:
    """Format a percentage like '14.0%', rounding half to even. Null becomes an empty string."""
    formatted = format_number(bround(percentage, decimals), decimals)
    return coalesce(concat(formatted, lit("%")), lit(""))


def format_money(amount: Column, symbol: str) -> Column:
    """Format an amount like 'Q1,234': no decimals, thousands separators, rounded half to even."""
    return concat(lit(symbol), format_number(amount, 0))
