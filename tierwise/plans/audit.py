"""Audit the consistency of a warehouse's snapshot, order facts and thresholds.

A run writes these tables sequentially and can be interrupted between writes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tierwise.operators import metrics
from tierwise.operators.scores import METRICS, CutPoints
from tierwise.operators.segments import get_policy_windows
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.scratch import materialize, scratch_scope
from tierwise.sources.warehouse import Warehouse

PORTFOLIO_METRICS = ("threshold", "n_active", "n_at_or_above")
TOLERANCE = 0.00005  # Half of the smallest monetary increment.


def audit_warehouse(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audit the latest snapshot and return the checked and failed record counts per check.

    Customer metrics are recomputed from the stored facts, and thresholds from the stored
    snapshot. Mismatches are written to ``audit/failures`` with both values, and the counts to
    ``audit/checks``. The three audited tables are not modified.
    """
    snapshot_date = max(warehouse.snapshots.dates(), default=date.min)
    snapshot = warehouse.snapshots.read_partitions([snapshot_date])
    with scratch_scope():
        expected_metrics = _recompute_metrics(
            snapshot, warehouse.order_facts.read(), snapshot_date
        )
        customer_checks = _reconcile(
            snapshot, expected_metrics, ["customer_id"], METRICS
        )
        cut_points = CutPoints(
            snapshot.withColumn("frequency_cut", lit(0.0)), [rules.spend_quantile]
        )
        stored_thresholds = warehouse.thresholds.read_partitions([snapshot_date])
        portfolio_checks = _reconcile(
            stored_thresholds,
            cut_points.thresholds(),
            ["segment", "rep_name"],
            PORTFOLIO_METRICS,
        )

        results = materialize(
            customer_checks.unionByName(portfolio_checks, allowMissingColumns=True)
        )
        warehouse.store("audit/failures", results.filter("failed").drop("failed"))
        check_names = explode(lit([*METRICS, *PORTFOLIO_METRICS])).alias("check_name")
        counts = (
            results.unionByName(
                warehouse.spark.range(1).select(check_names), allowMissingColumns=True
            )
            .groupBy("check_name")
            .agg(
                count("failed").alias("n_checked"), count_if("failed").alias("n_failed")
            )
        )
        return warehouse.store("audit/checks", counts)


def _recompute_metrics(
    snapshot: DataFrame, facts: DataFrame, snapshot_date: date
) -> DataFrame:
    windows = get_policy_windows(snapshot)
    grouped_orders = facts.groupBy("order_id", "customer_id", "ordered_at", "amount")
    totals = (
        metrics.look_back(
            grouped_orders.agg(count("*").alias("copies")),
            [snapshot_date],
            max(windows, default=-1),
        )
        .groupBy("customer_id")
        .agg(
            F.max("ordered_at").alias("last_order_at"),
            *metrics.window_total_aggs(windows)
        )
    )
    customers = snapshot.select("snapshot_date", "customer_id", "window_days")
    return metrics.with_recency(
        metrics.select_window_totals(
            customers.join(totals, "customer_id", "left"), windows
        )
    )


def _reconcile(
    stored_df: DataFrame,
    expected_df: DataFrame,
    join_keys: list[str],
    check_names: Sequence[str],
) -> DataFrame:
    """Return one row per key and check. A key missing from either side fails every check."""

    def build_check_result(check_name: str) -> Column:
        stored_value, expected_value = (
            col(side)[check_name].cast("double") for side in ("stored", "expected")
        )
        return struct(
            lit(check_name).alias("check_name"),
            stored_value.alias("stored_value"),
            expected_value.alias("expected_value"),
            coalesce(
                F.round(F.abs(stored_value - expected_value), 8) > TOLERANCE, lit(True)
            ).alias("failed"),
        )

    return (
        stored_df.select(*join_keys, struct(*check_names).alias("stored"))
        .join(
            expected_df.select(*join_keys, struct(*check_names).alias("expected")),
            join_keys,
            "full",
        )
        .select(*join_keys, inline(array(*map(build_check_result, check_names))))
    )
