"""Reporting on scored customers: tier movement, period metrics, filters and ranked lists."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tierwise.functions.dates import (
    truncate_to_date,
    days_before,
    elapsed_days,
    is_in_date_range,
)
from tierwise.functions.display import format_money, percent, format_percent
from tierwise.functions.money import money_sum
from tierwise.functions.tiers import TOP_TIER, movement, tier_position, tier_rank
from tierwise.operators.ranking import with_row_number

DEFAULT_PERIOD_DAYS = 365
FALLBACK_DATE_RANGE_DAYS = 720

LIST_COLUMNS = (
    "customer_name",
    "rep_name",
    "segment",
    "tier",
    "tier_prev",
    "movement",
    "period_recency",
    "period_orders",
    "period_volume",
)


def with_movement(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add ``tier_rank``, plus ``tier_prev`` and ``movement`` relative to the previous snapshot."""
    previous_tiers = previous_df.select("customer_id", col("tier").alias("tier_prev"))
    return current_df.join(previous_tiers, "customer_id", "left").withColumns(
        {"tier_rank": tier_rank("tier"), "movement": movement("tier_prev", "tier")}
    )


def date_bounds(facts: DataFrame, today: date) -> DataFrame:
    """Return one row with the first and last order dates and the default report period."""
    order_date = truncate_to_date("ordered_at")
    first_date = coalesce(
        F.min(order_date), lit(days_before(today, FALLBACK_DATE_RANGE_DAYS))
    )
    last_date = coalesce(F.max(order_date), lit(today))
    period_start = least(
        greatest(first_date, lit(days_before(today, DEFAULT_PERIOD_DAYS))), last_date
    )
    return facts.agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        period_start.alias("period_from"),
        last_date.alias("period_to"),
    )


def compute_period_metrics(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute volume, order count and recency for each customer with orders in the date range."""
    return (
        facts.filter(is_in_date_range("ordered_at", start_date, end_date))
        .groupBy("customer_id")
        .agg(
            money_sum("amount").alias("period_volume"),
            count_distinct("order_id").alias("period_orders"),
            F.min(elapsed_days("ordered_at", end_date)).alias("period_recency"),
        )
    )


def with_period_metrics(
    customers: DataFrame, metrics: DataFrame, default_recency: int
) -> DataFrame:
    """Join period metrics to customers; those without orders get zeros and ``default_recency``."""
    defaults = {
        "period_volume": 0.0,
        "period_orders": 0,
        "period_recency": default_recency,
    }
    return customers.join(metrics, "customer_id", "left").fillna(defaults)


def filter_customers(
    customers: DataFrame,
    rep_name: str | None = None,
    segments: Sequence[str] = (),
    tiers: Sequence[str] = (),
) -> DataFrame:
    """Return the customers matching all filters. A ``None`` rep or an empty list is ignored."""
    filters = {
        "rep_name": [] if rep_name is None else [rep_name],
        "segment": segments,
        "tier": tiers,
    }
    for column, values in filters.items():
        if values:
            customers = customers.filter(col(column).isin(list(values)))
    return customers


def filter_options(snapshot: DataFrame) -> DataFrame:
    """Return the active reps, segments and tiers that have customers, with their display order."""
    facet = col("facet")
    value = col("option_value")
    display_order = Window.partitionBy(facet).orderBy(
        when(facet == "tier", tier_position("option_value")), value
    )
    active_rep = when(col("is_active_rep"), col("rep_name")).alias("rep")
    return (
        snapshot.unpivot([], [active_rep, "segment", "tier"], "facet", "option_value")
        .dropna()
        .distinct()
        .withColumn("list_position", row_number().over(display_order).cast("long"))
    )


def find_rep_with_most_customers(customers: DataFrame) -> str | None:
    """Return the active rep with the most customers, breaking ties by name."""
    rep_counts = customers.filter("is_active_rep").groupBy("rep_name").count()
    top_rep = rep_counts.orderBy(desc("count"), "rep_name").first()
    return top_rep.rep_name if top_rep else None


def rank_customers(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Rank customers within each group by best tier, then by highest period volume."""
    order_by = [desc("tier_rank"), desc("period_volume"), asc("customer_id")]
    ranked_df = with_row_number(
        customers.select("customer_id", "tier_rank", *LIST_COLUMNS),
        group_cols,
        order_by,
    )
    return ranked_df.select("customer_id", "list_position", *LIST_COLUMNS)


def format_for_display(
    ranked_df: DataFrame,
    currency_symbol: str,
    show_rep: bool = True,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Format a ranked list's volume as text and rename its columns to ``headings``, if given."""
    volume_text = format_money(col("period_volume"), currency_symbol)
    hidden_cols = ["period_volume"] if show_rep else ["period_volume", "rep_name"]
    display_df = ranked_df.withColumn("volume_text", volume_text).drop(*hidden_cols)
    return display_df.withColumnsRenamed(dict(headings or {}))


def count_movements(customers: DataFrame) -> DataFrame:
    """Count customers per movement, largest first. Empty if no customer has a previous tier."""
    counts_df = customers.groupBy("movement").agg(
        count("*").alias("n_customers"), count("tier_prev").alias("n_compared")
    )
    sortable_entry = struct(-col("n_customers"), "movement", "n_customers")
    return (
        counts_df.agg(
            collect_list(sortable_entry).alias("entries"),
            F.sum("n_compared").alias("n_compared"),
        )
        .filter("n_compared > 0")
        .select(posexplode(sort_array("entries")).alias("index", "entry"))
        .selectExpr(
            "entry.movement", "index + 1L as list_position", "entry.n_customers"
        )
    )


def compute_kpis(customers: DataFrame, currency_symbol: str) -> DataFrame:
    """Return one row of report KPIs, as numbers and formatted text."""
    return customers.agg(*_kpi_aggs()).select(
        "n_customers",
        "n_buyers",
        format_percent(percent("n_buyers", "n_customers"), 0).alias("buyer_share"),
        "n_top",
        format_percent(percent("n_top", "n_customers"), 1).alias("top_share"),
        "n_up",
        "volume",
        format_money(col("volume"), currency_symbol).alias("volume_text"),
    )


def build_kpi_cube(customers: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of rep, segment and tier; null means all values.

    Customers are aggregated once at the finest grain, and the cube is rolled up from that result.
    """
    dimensions = ["rep_name", "segment", "tier"]
    count_cols = ["n_customers", "n_buyers", "n_top", "n_up"]
    # A cube over empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row_df = customers.sparkSession.range(1).select(
        *[lit(0).alias(name) for name in count_cols]
    )
    cube_df = (
        customers.groupBy(*dimensions)
        .agg(*_kpi_aggs())
        .unionByName(zero_row_df, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            money_sum("volume").alias("volume"),
            (grouping_id() == 2 ** len(dimensions) - 1).alias("is_grand_total"),
        )
    )
    return cube_df.filter("n_customers > 0 or is_grand_total").select(
        *dimensions,
        "n_customers",
        "n_buyers",
        percent("n_buyers", "n_customers").alias("buyer_percent"),
        "n_top",
        percent("n_top", "n_customers").alias("top_percent"),
        "n_up",
        "volume",
    )


def _kpi_aggs() -> list[Column]:
    return [
        count("*").alias("n_customers"),
        count_if(col("period_orders") > 0).alias("n_buyers"),
        count_if(col("tier") == TOP_TIER).alias("n_top"),
        count_if(col("movement") == "up").alias("n_up"),
        money_sum("period_volume").alias("volume"),
    ]
