"""Exact and approximate summary queries for a scoring run."""

from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import approximate
from tierwise.functions.dates import month_start
from tierwise.operators import summaries
from tierwise.queries.common import DEFAULT_CONFIG, Setup

DOMINANT_SHARE_THRESHOLD = 0.002


def segment_profile(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each metric's quartiles and 90th percentile for active customers, per segment."""
    return summaries.segment_profile(config.plan(spark, sf_dir).stored_metrics)


def segment_summary(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count active, inactive, recent and high-spend customers per segment."""
    return summaries.segment_summary(config.plan(spark, sf_dir).scored)


def segment_tier_shares(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return the count and share of each tier within each segment."""
    return summaries.segment_tier_shares(config.plan(spark, sf_dir).scored)


def global_summary(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return a run's tiers by descending size, with total, active and inactive customer counts."""
    return summaries.global_summary(config.plan(spark, sf_dir).scored)


def rep_coverage(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count the listed customers that have a rep, and the distinct reps assigned to them."""
    return summaries.rep_coverage(config.plan(spark, sf_dir).customer_reps)


def score_grid(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return active customers and spend for each cell of the 5x5x5 RFM score grid."""
    return summaries.score_grid(config.plan(spark, sf_dir).scored)


def approx_rfm_scores(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate percentiles and scores using quantile sketches."""
    return approximate.compute_approx_scores(config.plan(spark, sf_dir).stored_metrics)


def approx_rep_thresholds(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate spend thresholds per rep and segment using quantile sketches."""
    plan = config.plan(spark, sf_dir)
    return approximate.compute_approx_thresholds(
        plan.stored_customers, plan.rules.spend_quantile
    )


def approx_segment_profile(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the segment profile in a single pass using quantile sketches."""
    return approximate.compute_approx_profile(config.plan(spark, sf_dir).metrics)


def approx_period_buyers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return orders and buyers per month range in the last 12 months, from stored daily sketches."""
    sketches_df = approximate.daily_buyer_sketches(
        config.plan(spark, sf_dir).segmented_orders
    )
    stored_sketches_df = config.warehouse(spark).store(
        "daily_buyer_sketches", sketches_df
    )
    periods = [
        (
            month_start(config.as_of, start_offset),
            month_start(config.as_of, end_offset + 1) - timedelta(1),
        )
        for start_offset, end_offset in combinations_with_replacement(range(-11, 1), 2)
    ]
    return approximate.estimate_buyers_per_period(stored_sketches_df, periods)


def approx_dominant_accounts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Find heavy hitters: accounts whose share of a company's orders skews its metrics."""
    plan = config.plan(spark, sf_dir)
    contacts_df = plan.extracts["contacts"]
    return approximate.find_dominant_accounts(
        plan.qualifying(), contacts_df, DOMINANT_SHARE_THRESHOLD
    )
