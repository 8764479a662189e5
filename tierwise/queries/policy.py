"""Queries for calibrating the scoring policy."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import calibration
from tierwise.queries.common import DEFAULT_CONFIG, Setup

SWEEP_PERCENTILES = (50, 60, 75, 80)


def purchase_cycles(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute inter-purchase intervals and a suggested recency limit per segment."""
    return calibration.purchase_cycles(config.plan(spark, sf_dir).purchase_days)


def window_calibration(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Suggest a lookback window for each segment based on its purchase cycle."""
    return calibration.calibrate_windows(config.plan(spark, sf_dir))


def recalibrated_tiers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Show which customers would change tier under the suggested recency limits."""
    plan = config.plan(spark, sf_dir)
    cycles = calibration.purchase_cycles(plan.purchase_days)
    return calibration.recalibrated_tiers(plan.scored, cycles)


def policy_cut_sweep(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compute tier sizes for sixteen combinations of frequency and spend thresholds."""
    plan = config.plan(spark, sf_dir)
    return calibration.sweep_thresholds(
        plan.stored_customers, plan.rules.spend_quantile, SWEEP_PERCENTILES
    )
