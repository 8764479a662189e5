"""Sales team analytics: call lists, customer reassignment and sales by rep."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tierwise.functions.dates import truncate_to_date, truncate_to_month
from tierwise.functions.display import percent
from tierwise.functions.money import money_sum, round_money
from tierwise.operators import metrics, reps
from tierwise.operators.joins import SummaryTable
from tierwise.operators.ranking import with_row_number
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources.scratch import materialize

# Tiers of frequent or high-spend customers with no recent order.
OVERDUE_TIERS = ("FM", "F", "M")


def build_overdue_call_list(snapshot: DataFrame, calls_per_rep: int) -> DataFrame:
    """Return each active rep's highest-spend customers that are no longer recent.

    Spark applies the per-rep limit within each partition before shuffling for the window.
    """
    rep_window = Window.partitionBy("rep_name").orderBy(desc("monetary"), "customer_id")
    return (
        snapshot.filter(col("is_active_rep") & col("tier").isin(list(OVERDUE_TIERS)))
        .withColumn("list_position", row_number().over(rep_window))
        .filter(col("list_position") <= calls_per_rep)
        .select(
            "rep_name",
            col("list_position").cast("long"),
            "customer_id",
            "customer_name",
            "segment",
            "tier",
            "monetary",
            (col("recency_days") - col("recency_limit")).alias("days_overdue"),
        )
    )


def find_expiring_recency(scored: DataFrame, days_ahead: int) -> DataFrame:
    """Return customers whose recent status expires within ``days_ahead`` days unless they order.

    ``recent_until`` is the last as-of date at which they are still within their segment's recency
    limit and their last order is still within its window.
    """
    age_days = datediff("snapshot_date", truncate_to_date("last_order_at"))
    days_left = least(
        col("recency_limit") - col("recency_days"), col("window_days") - age_days
    )
    return scored.filter(col("is_recent") & (days_left < days_ahead)).select(
        "customer_id",
        "customer_name",
        "rep_name",
        "segment",
        "tier",
        "monetary",
        date_add("snapshot_date", days_left.cast("int")).alias("recent_until"),
    )


def reassign_orphans(customers: DataFrame) -> DataFrame:
    """Reassign customers without an active rep to their segment's active reps, balancing the load.

    A water-filling algorithm raises the smallest portfolios to a common size, which sets each
    rep's quota. Orphaned customers are then numbered and assigned in contiguous ranges of those
    sizes.
    """
    customers = materialize(
        customers.select("customer_id", "segment", "rep_name", "is_active_rep")
    )
    orphans = customers.filter("not is_active_rep").withColumnRenamed(
        "rep_name", "old_rep"
    )
    numbered_orphans = with_row_number(orphans, ["segment"], [col("customer_id")])

    ranges = sort_array(collect_list(struct("last_position", "new_rep", "new_load")))
    allocations = SummaryTable.of(
        _compute_rep_allocations(customers).groupBy("segment").agg(ranges.alias("runs"))
    )
    candidate_ranges = F.filter(
        "runs", lambda rep_range: rep_range["last_position"] >= col("list_position")
    )
    return (
        allocations.attach_to(numbered_orphans, ["segment"], "left")
        .withColumn("run", get(candidate_ranges, 0))
        .select("customer_id", "segment", "old_rep", "run.new_rep", "run.new_load")
    )


def _compute_rep_allocations(customers: DataFrame) -> DataFrame:
    """Compute the final load and last assigned orphan position per segment and receiving rep."""
    segment_window = Window.partitionBy("segment")
    load_window = segment_window.orderBy("load", "new_rep")
    candidate_rep = when(col("is_active_rep"), col("rep_name")).alias("new_rep")
    load = col("load")
    load_rank = col("place")
    pool_size = col("pool")
    # A rep is eligible if there are enough orphans to raise all smaller portfolios to its own load.
    fill_cutoff = F.max(
        when(load_rank * load <= pool_size, struct(load_rank, pool_size))
    ).over(segment_window)
    final_load = expr(
        "water.pool div water.place + int(place <= water.pool % water.place)"
    )
    return (
        customers.groupBy("segment", candidate_rep)
        .agg(count("*").alias("load"))
        .withColumn(
            "orphans", F.sum(when(col("new_rep").isNull(), load)).over(segment_window)
        )
        .filter("new_rep is not null")
        .withColumn("place", row_number().over(load_window))
        .withColumn("pool", col("orphans") + F.sum(load).over(load_window))
        .withColumn("water", fill_cutoff)
        .filter("place <= water.place")
        .withColumn("new_load", final_load)
        .filter("new_load > load")
        .withColumn("last_position", F.sum(col("new_load") - load).over(load_window))
    )


def owner_seller_volume(plan: ScoringPlan) -> DataFrame:
    """Aggregate orders, customers and volume per pair of owning rep and selling rep."""
    orders = plan.convert(plan.distinct_orders())
    orders_with_seller = reps.with_rep_name(
        orders, plan.extracts["reps"], "rep_id", "seller_rep"
    )
    orders_with_seller = orders_with_seller.fillna({"seller_rep": reps.UNASSIGNED})
    owner_order_count = F.sum("n_orders").over(Window.partitionBy("owner_rep"))
    return (
        _aggregate_portfolio_sales(
            plan, plan.segmented, orders_with_seller, "seller_rep"
        )
        .filter("seller_rep is not null")
        .selectExpr(
            "rep_name as owner_rep",
            "seller_rep",
            "n_orders",
            "n_buyers as n_customers",
            "volume",
        )
        .withColumn("order_percent", percent("n_orders", owner_order_count))
    )


def compute_monthly_trend(plan: ScoringPlan, first_month: date) -> DataFrame:
    """Compute monthly, rolling three-month and prior-year sales of each rep's current portfolio."""
    orders = plan.convert(plan.distinct_orders()).withColumn(
        "order_month", truncate_to_month("ordered_at")
    )
    sales = _aggregate_portfolio_sales(plan, plan.roster, orders, "order_month")

    # One row per rep, with a map of at most one entry per calendar month.
    month = col("order_month")
    map_entry = when(
        month.isNotNull(), struct(month, struct("n_buyers", "n_orders", "volume"))
    )
    n_months = (
        (plan.as_of.year - first_month.year) * 12
        + plan.as_of.month
        - first_month.month
        + 1
    )
    monthly_sales = (
        sales.groupBy("rep_name")
        .agg(map_from_entries(collect_list(map_entry)).alias("sales"))
        .withColumn("offset", explode(lit(list(range(n_months)))))
        .withColumn(
            "order_month", add_months(lit(first_month.replace(day=1)), "offset")
        )
        .withColumn("sales", try_element_at("sales", month))
        .select("rep_name", month, "sales.*")
        .fillna(0)
    )

    def lag_volume(months: int) -> Column:
        return lag("volume", months).over(Window.partitionBy("rep_name").orderBy(month))

    volume_3m = round_money(col("volume") + lag_volume(1) + lag_volume(2))
    return monthly_sales.withColumns(
        {"volume_3m": volume_3m, "volume_last_year": lag_volume(12)}
    )


def _aggregate_portfolio_sales(
    plan: ScoringPlan, customers: DataFrame, orders: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate buyers, orders and volume by owning ``rep_name`` and the orders' ``group_col``.

    A single pass over the orders yields both the totals and the latest order, which determines the
    owner. Customers without orders are grouped under a null ``group_col``.
    """
    partial_aggs = materialize(
        orders.groupBy("customer_id", group_col).agg(
            count("*").alias("n_orders"),
            money_sum("amount", "copies").alias("volume"),
            *metrics.latest_order_aggs(metrics.order_sort_key()),
        )
    )
    latest_orders = partial_aggs.groupBy("customer_id").agg(
        *metrics.merge_latest_order_aggs()
    )
    owners = plan.with_reps(customers.select("customer_id"), latest_orders)
    return (
        owners.select("customer_id", "rep_name")
        .join(partial_aggs, "customer_id", "left")
        .groupBy("rep_name", group_col)
        .agg(
            count("n_orders").alias("n_buyers"),
            F.sum("n_orders").alias("n_orders"),
            money_sum("volume").alias("volume"),
        )
    )
