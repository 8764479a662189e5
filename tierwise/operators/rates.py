"""Exchange rates and conversion to the reporting currency.

Missing, null and zero rates default to 1.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.functions.money import convert_money
from tierwise.operators.dated import select_by_snapshot_date, cross_join_dates
from tierwise.operators.joins import SummaryTable
from tierwise.rules import Rules


def get_latest_rates(
    fx_rates: DataFrame, dates: Sequence[date], rules: Rules
) -> DataFrame:
    """Return each currency's latest quote as of each date, breaking ties by highest ``rate_id``."""
    return (
        cross_join_dates(_filter_valid_quotes(fx_rates, max(dates), rules), dates)
        .filter(col("rate_date") <= col("snapshot_date"))
        .groupBy("snapshot_date", "currency_id")
        .agg(F.max(struct("rate_date", "rate_id", "rate")).alias("quote"))
        .select(
            "snapshot_date",
            "currency_id",
            "quote.rate_id",
            "quote.rate_date",
            "quote.rate",
        )
    )


def build_daily_rates(
    fx_rates: DataFrame, start_date: date, end_date: date, rules: Rules
) -> DataFrame:
    """Forward-fill each currency's rate over every ``day`` in the date range.

    Expanding to one row per day turns the as-of join of orders to quotes into an equi-join.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency_id").orderBy("rate_date")
    )
    return (
        _filter_valid_quotes(fx_rates, end_date, rules)
        .groupBy("currency_id", "rate_date")
        .agg(max_by("rate", "rate_id").alias("rate"))
        .withColumn("since", greatest("rate_date", lit(start_date)))
        .withColumn("until", coalesce(date_sub(next_rate_date, 1), lit(end_date)))
        .filter("since <= until")
        .select("currency_id", explode(sequence("since", "until")).alias("day"), "rate")
    )


def find_currency_id(currencies: DataFrame, code: str) -> int | None:
    """Return the lowest currency id whose code matches exactly, or ``None`` if there is none."""
    row = currencies.filter(col("code") == code).orderBy("currency_id").first()
    return row.currency_id if row else None


class SnapshotRates:
    """One exchange rate per currency and snapshot date, applied to that snapshot's full history."""

    def __init__(
        self,
        fx_rates: DataFrame,
        currencies: DataFrame,
        dates: Sequence[date],
        rules: Rules,
    ):
        rates_by_date = map_from_entries(collect_list(struct("snapshot_date", "rate")))
        latest_rates = SummaryTable.of(get_latest_rates(fx_rates, dates, rules))
        self._by_currency = latest_rates.reshape(
            lambda df: df.groupBy("currency_id").agg(rates_by_date.alias("rates"))
        )
        is_target = col("currency_id") == lit(
            find_currency_id(currencies, rules.currency)
        )
        target_rates = dict(
            latest_rates.rows.filter(is_target)
            .select("snapshot_date", "rate")
            .collect()
        )
        self._target_rate = select_by_snapshot_date(
            {day: lit(target_rates.get(day, 1.0)) for day in dates}
        )

    def convert(self, orders: DataFrame) -> DataFrame:
        """Convert ``amount`` to the reporting currency using the rates as of ``snapshot_date``."""
        source_rate = coalesce(try_element_at("rates", "snapshot_date"), lit(1.0))
        converted_amount = convert_money(col("amount"), source_rate, self._target_rate)
        orders_with_rates = orders.join(
            self._by_currency.join_side, "currency_id", "left"
        )
        return orders_with_rates.withColumn("amount", converted_amount).drop("rates")


def convert_at_order_date(
    orders: DataFrame, daily_rates: DataFrame, target_currency_id: int | None
) -> DataFrame:
    """Add ``source_rate``, ``target_rate`` and ``amount_dated`` as of each order's date.

    Args:
        daily_rates: The output of ``build_daily_rates`` for a date range covering the orders.
    """
    source_rates = SummaryTable.of(daily_rates.withColumnRenamed("rate", "source_rate"))
    target_rates = source_rates.reshape(
        lambda df: df.filter(col("currency_id") == lit(target_currency_id)).select(
            "day", col("source_rate").alias("target_rate")
        )
    )
    orders_with_rates = (
        orders.withColumn("day", truncate_to_date("ordered_at"))
        .join(source_rates.join_side, ["currency_id", "day"], "left")
        .join(target_rates.join_side, "day", "left")
    )
    effective_rates = {
        name: _rate_or_one(name) for name in ("source_rate", "target_rate")
    }
    converted_amount = convert_money(col("amount"), **effective_rates)
    return orders_with_rates.withColumns(
        {**effective_rates, "amount_dated": converted_amount}
    ).drop("day")


def _filter_valid_quotes(
    fx_rates: DataFrame, end_date: date, rules: Rules
) -> DataFrame:
    valid_df = fx_rates.filter(
        col("currency_id").isNotNull()
        & col("company_id").isin(list(rules.selling_companies))
        & (col("rate_date") <= end_date)
    )
    return valid_df.withColumn("rate", _rate_or_one("rate"))


def _rate_or_one(rate_col: str) -> Column:
    return when(col(rate_col) != 0, col(rate_col)).otherwise(1.0)
