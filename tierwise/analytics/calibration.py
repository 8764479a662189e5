"""Calibrate the scoring policy from order history and evaluate alternative policies."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    inline,
    least,
    lit,
    percentile,
    struct,
    when,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.functions.display import percent
from tierwise.functions.money import money_sum
from tierwise.functions.tiers import movement, assign_tier
from tierwise.operators.joins import SummaryTable
from tierwise.operators.orders import collect_order_periods, explode_with_next_period
from tierwise.operators.scores import CutPoints, is_recent
from tierwise.plans.scoring import ScoringPlan

RECENCY_COVERAGE_PERCENT = 90
WINDOW_COVERAGE_PERCENT = 99
CYCLES_PER_WINDOW = 4
WINDOW_STEP_DAYS = 30
MIN_GAPS_FOR_WINDOW = 100  # With fewer gaps, the 99th percentile is just the maximum.


def purchase_cycles(purchase_days: DataFrame) -> DataFrame:
    """Summarise purchase gaps per segment and suggest a recency limit that covers 90% of them."""
    quantiles = {"p50": 0.5, "p75": 0.75, "p90": 0.9}
    return (
        _gap_histogram(purchase_days, "recency_limit")
        .groupBy("segment")
        .agg(
            F.sum("count").alias("n_gaps"),
            *[
                percentile("gap", q, col("count")).alias(name)
                for name, q in quantiles.items()
            ],
            _gap_percentile(RECENCY_COVERAGE_PERCENT).alias("suggested_limit"),
            F.max("recency_limit").alias("recency_limit"),
            _percent_within(col("recency_limit")).alias("covered_percent"),
        )
    )


def calibrate_windows(plan: ScoringPlan) -> DataFrame:
    """Suggest a lookback window for every segment with repeat buyers, with or without a policy.

    The window is the smallest multiple of 30 days that meets two criteria over the segment's full
    order history. It must cover 99% of the gaps between purchases, so that customers classified
    as inactive rarely return. It must also span four long purchase cycles (the 90th percentile
    gap), so that there are enough orders for frequency to distinguish customers.

    The window is capped at the history length, and ``limited_by_history`` flags when the cap
    applies. ``thin_evidence`` flags suggestions based on too few gaps to be reliable. The last two
    columns give the current window and its coverage, and are null for segments without one.
    """
    purchase_days = collect_order_periods(
        plan.order_history(), plan.extracts["contacts"], truncate_to_date("ordered_at")
    )
    segmented_customers = plan.listed.filter("segment is not null")
    gap_stats = (
        _gap_histogram(
            purchase_days.join(segmented_customers, "customer_id"), "window_days"
        )
        .groupBy("segment", "window_days")
        .agg(
            F.sum("count").alias("n_gaps"),
            datediff(lit(plan.as_of), F.min("first_day"))
            .cast("long")
            .alias("history_days"),
            _gap_percentile(RECENCY_COVERAGE_PERCENT).alias("cycle_days"),
            _gap_percentile(WINDOW_COVERAGE_PERCENT).alias("return_days"),
            _percent_within(col("window_days")).alias("covered_percent"),
        )
    )
    required_days = greatest("return_days", col("cycle_days") * CYCLES_PER_WINDOW)
    rounded_days = ceil(required_days / WINDOW_STEP_DAYS) * WINDOW_STEP_DAYS
    return gap_stats.select(
        "segment",
        "n_gaps",
        "history_days",
        "cycle_days",
        "return_days",
        least(rounded_days, "history_days").alias("suggested_window_days"),
        (rounded_days > col("history_days")).alias("limited_by_history"),
        (col("n_gaps") < MIN_GAPS_FOR_WINDOW).alias("thin_evidence"),
        "window_days",
        "covered_percent",
    )


def recalibrated_tiers(scored: DataFrame, cycles: DataFrame) -> DataFrame:
    """Compare each customer's current tier with its tier under the suggested recency limit."""
    limits = SummaryTable.of(cycles.select("segment", "suggested_limit"))
    new_tier = assign_tier(
        col("active"), is_recent("new_limit"), col("is_frequent"), col("is_high_spend")
    )
    return (
        limits.attach_to(scored, ["segment"], "left")
        .withColumn("new_limit", coalesce("suggested_limit", "recency_limit"))
        .select(
            "customer_id", "segment", "new_limit", "tier", new_tier.alias("new_tier")
        )
        .withColumn("movement", movement("tier", "new_tier"))
    )


def sweep_thresholds(
    customers: DataFrame, spend_quantile: float, percents: Sequence[int]
) -> DataFrame:
    """Compute tier sizes for every pair of frequency cutoff and spend quantile in ``percents``.

    Customers are scanned once and pre-aggregated by the cutoffs they meet. Only the aggregated
    rows are then exploded per pair.

    Args:
        customers: Stored customer rows for a single snapshot date, ready for scoring.
        spend_quantile: The current spend quantile, used as the baseline for counting tier changes.
    """
    quantiles = [cut / 100 for cut in percents]
    cut_points = CutPoints(customers, [spend_quantile, *quantiles], quantiles)
    cutoff_flags = {
        f"frequent_at_{cut}": cut_points.is_frequent(cut / 100) for cut in percents
    }
    cutoff_flags |= {
        f"high_spend_at_{cut}": cut_points.is_high_spend(cut / 100) for cut in percents
    }
    flag_counts = (
        cut_points.score(**cutoff_flags)
        .groupBy(
            "segment",
            col("tier").alias("current_tier"),
            "active",
            "is_recent",
            *cutoff_flags,
        )
        .agg(count("*").alias("n"), money_sum("monetary").alias("spend"))
    )

    def build_scenario(f_cut: int, m_cut: int) -> Column:
        flag_cols = (
            "active",
            "is_recent",
            f"frequent_at_{f_cut}",
            f"high_spend_at_{m_cut}",
        )
        return struct(
            lit(f_cut).cast("long").alias("f_cut"),
            lit(m_cut).cast("long").alias("m_cut"),
            assign_tier(*map(col, flag_cols)).alias("tier"),
        )

    scenarios = array(*[build_scenario(*pair) for pair in product(percents, repeat=2)])
    changed_count = when(col("tier") != col("current_tier"), col("n")).otherwise(0)
    return (
        flag_counts.select("*", inline(scenarios))
        .groupBy("f_cut", "m_cut", "segment", "tier")
        .agg(
            F.sum("n").alias("n_customers"),
            F.sum(changed_count).alias("n_changed"),
            money_sum("spend").alias("volume"),
        )
    )


def _gap_histogram(purchase_days: DataFrame, policy_col: str) -> DataFrame:
    """Count purchase gaps by segment and length. The date range bounds the output size."""
    segment_window = Window.partitionBy("segment")
    gap = datediff("next_mark", "mark").cast("long").alias("gap")
    return (
        explode_with_next_period(purchase_days)
        .filter("next_mark is not null")
        .groupBy("segment", policy_col, gap)
        .agg(count("*").alias("count"), F.min("mark").alias("first_day"))
        .withColumn("up_to_gap", F.sum("count").over(segment_window.orderBy("gap")))
        .withColumn("all_gaps", F.sum("count").over(segment_window))
    )


def _gap_percentile(percentage: int) -> Column:
    """Return an aggregate for the smallest gap whose cumulative percentage reaches ``percentage``."""
    return F.min(
        when(col("up_to_gap") * 100 >= col("all_gaps") * percentage, col("gap"))
    )


def _percent_within(limit: Column) -> Column:
    return percent(
        F.sum((col("gap") <= limit).cast("long") * col("count")), F.sum("count")
    )
