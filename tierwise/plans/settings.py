"""Persist the policy and rules of each scoring run so that its snapshot can be audited later."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tierwise.plans.scoring import ScoringPlan
from tierwise.rules import Rules
from tierwise.sources import schemas
from tierwise.sources.tables import DatedTable
from tierwise.sources.warehouse import Warehouse

SETTINGS_SCHEMA = """
    snapshot_date date, segment string, window_days bigint, recency_limit bigint,
    frequency_cut double, frequency_top_percent double, lookback_days bigint,
    monetary_quantile double, target_currency string, order_states string, sales_companies string,
    staff_companies string, n_customers bigint, n_frequent bigint, repeats_add_money boolean"""


def get_settings_table(warehouse: Warehouse) -> DatedTable:
    """Return the settings table: one row per date and policy segment, from that date's last run."""
    return DatedTable(
        warehouse.spark, warehouse.path("run_summaries/settings"), SETTINGS_SCHEMA
    )


def build_effective_settings(plan: ScoringPlan) -> DataFrame:
    """Return the plan's policy and rules with total and frequent customer counts per segment."""
    rules = plan.rules
    run_settings = {
        "snapshot_date": plan.as_of,
        "lookback_days": plan.lookback_days,
        "monetary_quantile": rules.spend_quantile,
        "target_currency": rules.currency,
        "order_states": ",".join(rules.confirmed_states),
        "sales_companies": ",".join(map(str, rules.selling_companies)),
        "staff_companies": ",".join(map(str, rules.employing_companies)),
        "repeats_add_money": rules.repeats_add_money,
    }
    segment_counts = (
        plan.scored.filter(col("snapshot_date") == plan.as_of)
        .groupBy("segment")
        .agg(
            count("*").alias("n_customers"), count_if("is_frequent").alias("n_frequent")
        )
    )
    return (
        plan.extracts["segment_policy"]
        .join(segment_counts, "segment", "left")
        .fillna(0, ["n_customers", "n_frequent"])
        .withColumn("frequency_top_percent", 100 * (1 - col("frequency_cut")))
        .withColumns({name: lit(value) for name, value in run_settings.items()})
    )


def load_settings(warehouse: Warehouse, snapshot_date: date) -> tuple[Rules, DataFrame]:
    """Load the rules and policy that ``run_scoring`` needs to reproduce a stored date's tiers."""
    table = get_settings_table(warehouse)
    if snapshot_date not in table.dates():
        raise ValueError(f"the warehouse holds no settings of {snapshot_date}")
    segment_rows = table.read_partitions([snapshot_date]).collect()

    def parse_comma_separated(text: str, item_type: type) -> tuple:
        return tuple(map(item_type, text.split(","))) if text else ()

    run_settings = segment_rows[0]
    rules = Rules(
        confirmed_states=parse_comma_separated(run_settings.order_states, str),
        selling_companies=parse_comma_separated(run_settings.sales_companies, int),
        employing_companies=parse_comma_separated(run_settings.staff_companies, int),
        currency=run_settings.target_currency,
        spend_quantile=run_settings.monetary_quantile,
        repeats_add_money=run_settings.repeats_add_money,
    )
    policy_schema = StructType.fromDDL(schemas.EXTRACT_SCHEMAS["segment_policy"])
    policy_table = pa.table(
        {name: [row[name] for row in segment_rows] for name in policy_schema.names}
    )
    return rules, warehouse.spark.createDataFrame(policy_table, policy_schema)
