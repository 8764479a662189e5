"""Summaries of a single scoring date, used to monitor a run.

Window functions in this module run over counts per segment and tier, never over customer rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    posexplode,
    sort_array,
    struct,
    when,
)

from tierwise.functions.display import percent
from tierwise.functions.money import money_sum
from tierwise.functions.tiers import INACTIVE, tier_position
from tierwise.operators.order_statistics import compute_exact_quantiles
from tierwise.operators.reps import UNASSIGNED
from tierwise.operators.scores import METRICS

PROFILE_QUANTILES = {"p25": 0.25, "med": 0.5, "p75": 0.75, "p90": 0.9}


def count_by_tier(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Count customers per group and tier, and add each tier's display position."""
    counts_df = customers.groupBy(*group_cols, "tier").agg(
        count("*").alias("n_customers")
    )
    position = tier_position("tier").alias("tier_position")
    return counts_df.select(*group_cols, "tier", position, "n_customers")


def segment_profile(customers: DataFrame) -> DataFrame:
    """Compute exact metric quantiles per segment for active customers, from materialized input."""
    measures = [col(name).cast("double") for name in METRICS]
    unpivoted_df = customers.filter("active").unpivot(
        "segment", measures, "metric", "value"
    )
    quantiles = compute_exact_quantiles(
        unpivoted_df, ["segment", "metric"], "value", PROFILE_QUANTILES
    )
    return quantiles.reshape(
        lambda df: df.unpivot(
            ["segment", "metric"], list(PROFILE_QUANTILES), "stat", "value"
        )
        .groupBy("segment", "stat")
        .pivot("metric", list(METRICS))
        .max("value")
    ).rows


def segment_summary(scored: DataFrame) -> DataFrame:
    """Count active, inactive, recent and high-spend customers per segment.

    Percentages are relative to all customers in the segment, including inactive ones.
    """
    total_count = count("*")
    recent_count = count_if("is_recent")
    high_spend_count = count_if("is_high_spend")
    return scored.groupBy("segment", "window_days", "recency_limit").agg(
        count_if("active").alias("n_active"),
        count_if(~col("active")).alias("n_inactive"),
        recent_count.alias("n_recent"),
        percent(recent_count, total_count).alias("recent_percent"),
        high_spend_count.alias("n_high_monetary"),
        percent(high_spend_count, total_count).alias("high_monetary_percent"),
    )


def segment_tier_shares(scored: DataFrame) -> DataFrame:
    """Return the customer count and share of each tier within its segment."""
    segment_total = F.sum("n_customers").over(Window.partitionBy("segment"))
    counts_df = count_by_tier(scored, "segment")
    return counts_df.withColumn("share_percent", percent("n_customers", segment_total))


def global_summary(scored: DataFrame) -> DataFrame:
    """Rank tiers by descending customer count, with the run's totals on each row."""
    tier_counts = collect_list(
        struct(-col("n_customers"), "tier_position", "tier", "n_customers")
    )
    inactive_count = when(col("tier") == INACTIVE, col("n_customers")).otherwise(0)
    totals_df = count_by_tier(scored).agg(
        sort_array(tier_counts).alias("tiers"),
        F.sum("n_customers").alias("total_customers"),
        F.sum(inactive_count).alias("total_inactive"),
    )
    return totals_df.select("*", posexplode("tiers").alias("index", "entry")).select(
        "entry.tier",
        (col("index") + 1).cast("long").alias("list_position"),
        "entry.n_customers",
        percent("entry.n_customers", "total_customers").alias("share_percent"),
        "total_customers",
        (col("total_customers") - col("total_inactive")).alias("total_active"),
        "total_inactive",
    )


def rep_coverage(customer_reps: DataFrame) -> DataFrame:
    """Count distinct reps, assigned customers, last-order assignments and total customers."""
    is_assigned = col("rep_name") != UNASSIGNED
    return customer_reps.agg(
        count_distinct(when(is_assigned, col("rep_name"))).alias("n_reps"),
        count_if(is_assigned).alias("n_assigned"),
        count_if(col("rep_source") == "last_order").alias("n_from_last_order"),
        count("*").alias("n_customers"),
    )


def score_grid(scored: DataFrame) -> DataFrame:
    """Aggregate active customers and their metrics by segment and RFM score combination."""
    group_cols = ["segment", "r_score", "f_score", "m_score"]
    metric_aggs = {
        "mean_recency": avg("recency_days"),
        "mean_frequency": avg("frequency"),
        "volume": money_sum("monetary"),
    }
    grid_df = (
        scored.filter("active")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_customers"),
            *[expr.alias(name) for name, expr in metric_aggs.items()]
        )
    )
    share = percent(
        "n_customers", F.sum("n_customers").over(Window.partitionBy("segment"))
    )
    return grid_df.select(
        *group_cols, "n_customers", share.alias("customer_percent"), *metric_aggs
    )
