"""Queries that transform raw extracts into clean orders, segments, exchange rates and reps."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import hierarchy, rates, reps
from tierwise.plans.scoring_run import publish_segments
from tierwise.queries.common import DEFAULT_CONFIG, Setup


def segment_load(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Load one current segment row per customer, quarantining rows that have no customer."""
    warehouse = config.warehouse(spark)
    publish_segments(config.plan(spark, sf_dir), warehouse)
    return warehouse.segments.read()


def confirmed_orders(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return the selling companies' confirmed orders in the lookback window.

    Each order is attributed to its contact's commercial parent.
    """
    return config.plan(spark, sf_dir).confirmed_orders.select(
        "order_id",
        "ordered_at",
        "contact_id",
        "customer_id",
        "currency_id",
        "amount",
        "rep_id",
        "company_id",
    )


def order_facts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return the order fact table for segmented customers, in the reporting currency."""
    facts_table = config.warehouse(spark).order_facts
    facts_table.replace(config.plan(spark, sf_dir).order_facts)
    return facts_table.read()


def latest_rates(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest exchange rate per currency, which scoring applies to all history."""
    fx_rates = config.extracts(spark, sf_dir)["fx_rates"]
    return rates.get_latest_rates(fx_rates, [config.as_of], config.rules).drop(
        "snapshot_date"
    )


def order_date_conversion(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each order's amount at both the order-date and the latest exchange rates."""
    plan = config.plan(spark, sf_dir)
    fx_rates = plan.extracts["fx_rates"]
    daily_rates = rates.build_daily_rates(
        fx_rates, plan.lookback_start, plan.as_of, plan.rules
    )
    target_currency_id = rates.find_currency_id(
        plan.extracts["currencies"], plan.rules.currency
    )
    converted_orders = rates.convert_at_order_date(
        plan.segmented_orders, daily_rates, target_currency_id
    )
    return plan.convert(converted_orders).selectExpr(
        "order_id",
        "customer_id",
        "source_rate",
        "target_rate",
        "amount_dated",
        "amount as amount_latest",
    )


def active_reps(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return the names of currently employed reps."""
    extracts = config.extracts(spark, sf_dir)
    staff_tables = extracts["staff_contracts"], extracts["employees"], extracts["reps"]
    return reps.active_reps(*staff_tables, config.rules)


def customer_reps(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve each segmented customer's rep, falling back to its latest order's seller, if any."""
    return config.plan(spark, sf_dir).customer_reps.select(
        "customer_id", "rep_name", "rep_source"
    )


def account_roots(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve each contact's root account after all acquisitions, and flag hierarchy cycles."""
    return hierarchy.find_account_roots(config.extracts(spark, sf_dir)["contacts"])
