"""Recency, frequency and monetary (RFM) metrics per customer."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lit,
    max_by,
    struct,
    timestamp_diff,
    when,
)

from tierwise.functions.dates import truncate_to_date, elapsed_days, start_of_day
from tierwise.functions.money import money_sum
from tierwise.operators.dated import cross_join_dates

CUSTOMER_SNAPSHOT_KEYS = ("customer_id", "snapshot_date")


def look_back(
    orders: DataFrame, dates: Sequence[date], days: int, lookahead_days: int = 0
) -> DataFrame:
    """Repeat each order per ``snapshot_date`` whose lookback includes it, adding ``age`` in days.

    A window of w days covers ages 0 to w, inclusive.

    Args:
        lookahead_days: Also keep orders up to this many days after each date, with negative ages.
    """
    dated_orders = cross_join_dates(
        orders.withColumn("order_day", truncate_to_date("ordered_at")), dates
    )
    orders_with_age = dated_orders.withColumn(
        "age", datediff("snapshot_date", "order_day")
    )
    return orders_with_age.filter(col("age").between(-lookahead_days, days))


def order_sort_key(
    ordered_at: str = "ordered_at", order_id: str = "order_id"
) -> Column:
    """Return a numeric sort key that is highest for the latest order, breaking ties by lowest id.

    A struct would give the same ordering, but would force a sort aggregate over all orders instead
    of a hash aggregate.
    """
    micros = timestamp_diff(
        "MICROSECOND", start_of_day(date(1970, 1, 1)), col(ordered_at)
    )
    return micros.cast("decimal(18,0)") * lit(Decimal(2**64)) - col(order_id)


def latest_order_aggs(sequence: Column | str) -> list[Column]:
    """Return aggregates for the time, id and rep of the order with the highest ``order_sort_key``."""
    return [
        F.max("ordered_at").alias("last_order_at"),
        max_by("order_id", sequence).alias("last_order_id"),
        max_by("rep_id", sequence).alias("last_rep_id"),
    ]


def merge_latest_order_aggs() -> list[Column]:
    """Return aggregates that merge partial results of ``latest_order_aggs``."""
    sort_key = order_sort_key("last_order_at", "last_order_id")
    column_names = ("last_order_at", "last_order_id", "last_rep_id")
    return [max_by(name, sort_key).alias(name) for name in column_names]


def window_total_aggs(
    windows: Sequence[int], frequency_weight: Column | int = 1
) -> list[Column]:
    """Return aggregates for order count and spend per window.

    Expects currency-converted orders with ``age`` and ``copies``. The policy has few windows, so
    orders are pre-aggregated for all of them before the join to customers. This leaves one row per
    customer and avoids join skew.

    Args:
        frequency_weight: The amount each row contributes to frequency.
    """

    def aggregate_window(days: int) -> Column:
        in_window = expr(f"bigint(age between 0 and {days})")
        return struct(
            F.sum(in_window * frequency_weight).alias("frequency"),
            money_sum("amount", in_window * col("copies")).alias("monetary"),
        )

    return [aggregate_window(days).alias(_window_total_name(days)) for days in windows]


def select_window_totals(customers: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Select ``frequency`` and ``monetary`` for each row's ``window_days`` from ``window_total_aggs``."""

    def select_metric(metric: str, data_type: str) -> Column:
        window_days = col("window_days")
        cases = [
            when(window_days == days, col(_window_total_name(days))[metric])
            for days in windows
        ]
        return coalesce(*cases, lit(0).cast(data_type))

    metric_cols = {
        "frequency": select_metric("frequency", "long"),
        "monetary": select_metric("monetary", "double"),
    }
    return customers.withColumns(metric_cols).drop(*map(_window_total_name, windows))


def with_metrics(
    customers: DataFrame,
    orders: DataFrame,
    windows: Sequence[int],
    keys: Sequence[str] = CUSTOMER_SNAPSHOT_KEYS,
) -> DataFrame:
    """Add RFM metrics and ``active``, plus the latest order and ``order_rows`` in the lookback period.

    Args:
        customers: One row per key, with ``window_days``.
        orders: One currency-converted row per order and date, with ``age``, ``copies`` and
            ``sequence``.
    """
    totals = orders.groupBy(*keys).agg(
        *latest_order_aggs("sequence"),
        *window_total_aggs(windows),
        F.sum("copies").alias("order_rows"),
    )
    return with_recency(
        select_window_totals(customers.join(totals, list(keys), "left"), windows)
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``active`` and ``recency_days``. Recency is ``window_days`` if the window has no orders."""
    is_active = col("frequency") > 0
    recency = elapsed_days("last_order_at", col("snapshot_date"))
    return customers.withColumns(
        {
            "active": is_active,
            "recency_days": when(is_active, recency).otherwise(col("window_days")),
            "last_order_at": when(is_active, col("last_order_at")),
        }
    )


def _window_total_name(days: int) -> str:
    return f"within_{days}_days"
