"""Queries on customer tier and activity history."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import history
from tierwise.operators.portfolio import compute_period_metrics
from tierwise.plans.spells import SpellHistory
from tierwise.queries.common import DEFAULT_CONFIG, Setup
from tierwise.sources.scratch import materialize


def tier_transitions(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each segment's tier transition matrix between consecutive snapshots."""
    plan = config.plan(spark, sf_dir, config.half_year)
    return history.transition_matrix(
        history.compute_tier_transitions(plan.scored, plan.dates, plan.dated_tasks)
    )


def tier_spells(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Build the SCD Type 2 tier history, merging the last date twice to exercise idempotency."""
    scored = config.plan(spark, sf_dir, config.half_year).scored
    tiers = materialize(
        scored.select("snapshot_date", "customer_id", "segment", "tier")
    )
    spells = SpellHistory(config.warehouse(spark))
    spells.rebuild(tiers, config.half_year[:-1])
    spells.add(tiers, config.half_year[-1])
    spells.add(tiers, config.half_year[-1])
    return spells.read()


def tier_change_causes(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """List R/F/M flag changes since the previous snapshot and whether the customer caused them."""
    return history.explain_tier_letter_changes(
        config.plan(spark, sf_dir, config.half_year[-2:])
    )


def threshold_history(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write each rep's spend thresholds and return their changes between snapshots."""
    thresholds_table = config.warehouse(spark).thresholds
    plan = config.plan(spark, sf_dir, config.half_year)
    thresholds_table.replace_dates(plan.cut_points.thresholds(), plan.dates)
    return history.compute_threshold_changes(thresholds_table)


def tier_backtest(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each tier's purchases in the 90 days after scoring."""
    actuals = compute_period_metrics(
        config.plan(spark, sf_dir).order_facts, *config.trial_period
    )
    return history.backtest_tiers(
        config.plan(spark, sf_dir, config.trial_date).scored, actuals
    )


def late_order_restatement(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Show how late-arriving orders would have changed the snapshot from a month ago."""
    return history.restate_late_orders(config.plan(spark, sf_dir, config.half_year[-3]))


def daily_active_customers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count active and recent customers per segment and day over the last six months."""
    return history.daily_active_customers(
        config.plan(spark, sf_dir), config.half_year_start
    )


def cohort_retention(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly retention by segment and first-purchase cohort."""
    return history.cohort_retention(config.plan(spark, sf_dir))
