"""Revenue analytics: concentration, period-over-period change and corporate group rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    when,
)

from tierwise.functions.dates import elapsed_days, is_in_date_range
from tierwise.functions.display import percent
from tierwise.functions.money import money_sum, to_money_units
from tierwise.operators.hierarchy import find_account_roots
from tierwise.operators.ranking import with_row_number
from tierwise.plans.scoring import ScoringPlan

# A customer qualifies for a class if the spend share of those ranked above it is below the cutoff.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_revenue_concentration(customers: DataFrame) -> DataFrame:
    """Rank each segment's paying customers by spend and assign ABC classes by cumulative share."""
    paying_customers = customers.filter("monetary > 0").select(
        "customer_id",
        "segment",
        "monetary",
        to_money_units(col("monetary")).cast("decimal(38,0)").alias("units"),
    )
    sort_order = [desc("monetary"), asc("customer_id")]
    running_total = col("running_total")
    segment_total = col("group_total")
    scaled_preceding_total = (running_total - col("units")) * 100
    abc_class = (
        when(scaled_preceding_total < segment_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_total < segment_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return with_row_number(
        paying_customers, ["segment"], sort_order, weight="units"
    ).select(
        "customer_id",
        "segment",
        "monetary",
        "list_position",
        percent(running_total.cast("double"), segment_total.cast("double")).alias(
            "running_percent"
        ),
        abc_class.alias("abc_class"),
    )


def compute_volume_bridge(
    facts: DataFrame,
    base_period: tuple[date, date],
    comparison_period: tuple[date, date],
) -> DataFrame:
    """Break down each segment's volume change by gained, lost, growing and shrinking customers.

    Args:
        base_period: First and last day of the earlier period.
        comparison_period: First and last day of the later period.
    """
    in_base = is_in_date_range("ordered_at", *base_period)
    in_comparison = is_in_date_range("ordered_at", *comparison_period)
    customers = (
        facts.filter(in_base | in_comparison)
        .groupBy("customer_id", "segment")
        .agg(
            bool_or(in_base).alias("bought_before"),
            bool_or(in_comparison).alias("bought_after"),
            money_sum(when(in_base, col("amount"))).alias("before"),
            money_sum(when(in_comparison, col("amount"))).alias("after"),
        )
    )
    change = col("after") - col("before")
    change_kind = (
        when(~col("bought_before"), "gained")
        .when(~col("bought_after"), "lost")
        .when(change > 0, "grew")
        .when(change < 0, "shrank")
        .otherwise("flat")
    )
    return customers.groupBy("segment", change_kind.alias("change_kind")).agg(
        count("*").alias("n_customers"),
        money_sum("before").alias("volume_before"),
        money_sum("after").alias("volume_after"),
        money_sum(change).alias("volume_change"),
    )


def compute_corporate_group_metrics(plan: ScoringPlan) -> DataFrame:
    """Compute recency, frequency and spend per corporate group over the lookback window.

    A contact with no root account falls back to its one-hop ``customer_id``.
    """
    by_contact = (
        plan.convert(plan.distinct_orders())
        .groupBy("contact_id", "customer_id")
        .agg(
            F.max("ordered_at").alias("last_order_at"),
            count("*").alias("n_orders"),
            money_sum("amount", "copies").alias("spend"),
        )
    )
    return (
        by_contact.join(
            find_account_roots(plan.extracts["contacts"]), "contact_id", "left"
        )
        .groupBy(coalesce("root_id", "customer_id").alias("group_id"))
        .agg(
            count_distinct("customer_id").alias("n_customers"),
            F.min(elapsed_days("last_order_at", plan.as_of)).alias("recency_days"),
            F.sum("n_orders").alias("frequency"),
            money_sum("spend").alias("monetary"),
        )
    )
