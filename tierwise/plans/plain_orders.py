"""Scoring for a simple orders dataset with one currency, no account hierarchy and no reps."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, struct

from tierwise.functions.dates import days_before, is_in_date_range
from tierwise.functions.money import amount_or_zero, round_money
from tierwise.operators.dated import cross_join_dates
from tierwise.operators.metrics import (
    select_window_totals,
    look_back,
    window_total_aggs,
    with_recency,
)
from tierwise.operators.scores import CutPoints
from tierwise.rules import DEFAULT_RULES
from tierwise.sources.scratch import materialize


class SegmentPolicy(NamedTuple):
    """Scoring parameters for one segment, equivalent to a row of ``segment_policy``."""

    window_days: int
    recency_limit: int
    frequency_cut: float = 0.6


def score_plain_orders(
    orders: DataFrame,
    customers: DataFrame,
    policies: Mapping[str, SegmentPolicy],
    as_of: date,
    spend_quantile: float = DEFAULT_RULES.spend_quantile,
) -> DataFrame:
    """Score and tier the customers whose segment has a policy.

    Args:
        orders: One row per sale: ``customer_id``, ``ordered_at`` and ``amount``.
        customers: One row per ``customer_id``, with ``segment`` and ``territory``. Spend is
            compared within a territory, which takes the place of a rep's portfolio.
    """
    policy_structs = [
        struct(*[lit(value).alias(name) for name, value in policy._asdict().items()])
        for policy in policies.values()
    ]
    policy_by_segment = map_from_arrays(lit(list(policies)), array(*policy_structs))
    eligible_customers = (
        customers.filter(col("segment").isin(list(policies)))
        .withColumn("policy", policy_by_segment[col("segment")])
        .select("customer_id", "segment", "territory", "policy.*")
    )

    windows = sorted({policy.window_days for policy in policies.values()})
    sales = orders.filter(
        is_in_date_range("ordered_at", days_before(as_of, windows[-1]), as_of)
    )
    totals = (
        look_back(sales, [as_of], windows[-1])
        .withColumns(
            {"amount": round_money(amount_or_zero(col("amount"))), "copies": lit(1)}
        )
        .groupBy("customer_id")
        .agg(F.max("ordered_at").alias("last_order_at"), *window_total_aggs(windows))
    )
    customer_totals = cross_join_dates(eligible_customers, [as_of]).join(
        totals, "customer_id", "left"
    )
    customer_metrics = materialize(
        with_recency(select_window_totals(customer_totals, windows))
    )
    return CutPoints(customer_metrics, [spend_quantile], portfolio="territory").score()
