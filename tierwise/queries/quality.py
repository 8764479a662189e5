"""Data quality checks on the extracts."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import quality
from tierwise.queries.common import DEFAULT_CONFIG, Setup

LAG_DAYS = (0, 1, 3, 7, 15, 30, 60, 90)


def source_audit(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Check for duplicates, nulls and orphaned foreign keys that would silently distort scores."""
    return quality.audit_sources(config.extracts(spark, sf_dir))


def order_drop_reasons(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Count the order rows that each rule filters out before scoring, per company."""
    return quality.count_drop_reasons(config.plan(spark, sf_dir))


def unsegmented_buyers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Find buyers left unscored by the segment list, with their order volume."""
    return quality.unsegmented_buyers(config.plan(spark, sf_dir))


def order_amount_outliers(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Find orders far above the customer's typical amount, which may be data entry errors."""
    return quality.find_amount_outliers(config.plan(spark, sf_dir).distinct_facts)


def rate_exposure(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Report volume per currency and whether its rate is quoted, stale or defaulted to 1."""
    return quality.compute_fx_rate_exposure(config.plan(spark, sf_dir))


def order_entry_lag(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Measure each company's order completeness at several lags after the order date."""
    return quality.compute_entry_lag(config.plan(spark, sf_dir).sales(), LAG_DAYS)
