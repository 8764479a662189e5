"""Forecast tier mix and lifetime value by modelling tiers as a Markov chain per segment.

After transitions are counted, each segment is a single row holding a 9x9 transition matrix.
"""

import math
import operator
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tierwise.functions.dates import truncate_to_date, is_in_date_range
from tierwise.functions.money import money_sum
from tierwise.functions.tiers import TIERS
from tierwise.operators.dated import repartition_by_customer
from tierwise.operators.joins import SummaryTable


def forecast_tier_mix(
    scored: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Forecast customer counts per segment and tier, from now to ``num_steps`` snapshots ahead.

    A tier with no observed outgoing transitions is treated as an absorbing state.
    """
    current_mix = (
        scored.groupBy("segment", "tier")
        .count()
        .groupBy("segment")
        .agg(_collect_map(col("tier"), col("count")).alias("customers"))
    )
    chains = transitions.groupBy("segment").agg(
        _collect_transition_probabilities(), collect_set("tier_from").alias("sources")
    )

    def inflow_probability(target: Column, source: Column) -> Column:
        self_loop = (source == target).cast("double")
        return when(
            array_contains("sources", source), _transition_probability(source, target)
        ).otherwise(self_loop)

    initial_counts = _build_tier_vector(lambda tier: _get_or_zero("customers", tier))
    forecast = aggregate(
        array_repeat(lit(0), num_steps),
        array(initial_counts),
        lambda acc, _: array_append(
            acc, _multiply_matrix_vector("inflows", element_at(acc, -1))
        ),
    )
    return (
        current_mix.join(chains, "segment", "left")
        .withColumn("inflows", _build_tier_matrix(inflow_probability))
        .select("segment", posexplode(forecast).alias("steps_ahead", "mix"))
        .select("*", explode(map_from_arrays(lit(list(TIERS)), "mix")))
        .selectExpr(
            "segment",
            "key as tier",
            "bigint(steps_ahead)",
            "value as expected_customers",
        )
    )


def with_step_revenue(
    transitions: DataFrame,
    facts: DataFrame,
    dates: Sequence[date],
    tasks: int | None = None,
) -> DataFrame:
    """Add ``earned`` to each transition: revenue after its snapshot date, through the next one.

    Revenue is aggregated to one row per customer before the join, which avoids reshuffling
    ``transitions``.

    Args:
        tasks: The partition count that was passed to ``compute_tier_transitions``.
    """
    dates = sorted(dates)
    order_date = truncate_to_date("ordered_at")
    step_start = coalesce(
        *[when(order_date > start, start) for start in reversed(dates)]
    )
    step_revenue = (
        facts.filter(is_in_date_range("ordered_at", dates[0] + timedelta(1), dates[-1]))
        .groupBy("customer_id", step_start.alias("snapshot_date"))
        .agg(money_sum("amount").alias("earned"))
    )
    revenue_by_date = _collect_map(col("snapshot_date"), col("earned")).alias("earned")
    customer_revenue = (
        repartition_by_customer(step_revenue, tasks)
        .groupBy("customer_id")
        .agg(revenue_by_date)
    )
    joined = transitions.join(customer_revenue, "customer_id", "left")
    return joined.withColumn("earned", try_element_at("earned", "snapshot_date"))


def compute_lifetime_values(
    scored: DataFrame, transitions: DataFrame, discount: float
) -> DataFrame:
    """Return each customer's mean revenue per step and lifetime value, based on segment and tier.

    Solves v = step_volume + discount * P v by value iteration, with enough iterations to bring the
    truncation error below double precision.

    Args:
        transitions: The transition matrix, with the total ``earned`` of each transition.
        discount: The discount factor per step, strictly between 0 and 1.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must lie strictly between 0 and 1")
    iterations = math.ceil(math.log(2**-53) / math.log(discount))

    def mean_step_revenue(tier: str) -> Column:
        is_source_tier = (col("tier_from") == tier).cast("long")
        transition_count = F.sum(is_source_tier * col("n_transitions"))
        return zeroifnull(
            try_divide(money_sum("earned", is_source_tier), transition_count)
        )

    def update_values(values: Column, _: Column) -> Column:
        future_values = _multiply_matrix_vector("outflows", values)
        return zip_with(
            "step_volume",
            future_values,
            lambda current, future: current + discount * future,
        )

    tier_values = (
        transitions.groupBy("segment")
        .agg(
            _collect_transition_probabilities(),
            array(*map(mean_step_revenue, TIERS)).alias("step_volume"),
        )
        .withColumns(
            {
                "outflows": _build_tier_matrix(_transition_probability),
                "tier": lit(list(TIERS)),
            }
        )
        .withColumn(
            "lifetime_value",
            aggregate(
                array_repeat(lit(0), iterations), col("step_volume"), update_values
            ),
        )
        .select("segment", inline(arrays_zip("tier", "step_volume", "lifetime_value")))
    )
    customers = scored.select("customer_id", "segment", "tier")
    customer_values = SummaryTable.of(tier_values).attach_to(
        customers, ["segment", "tier"], "left"
    )
    return customer_values.fillna(0.0, ["step_volume", "lifetime_value"])


def _collect_map(key: Column, value: Column) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


def _get_or_zero(map_col: str, key: Column) -> Column:
    return coalesce(try_element_at(map_col, key), lit(0.0))


def _collect_transition_probabilities() -> Column:
    return _collect_map(array("tier_from", "tier_to"), col("probability")).alias(
        "probabilities"
    )


def _transition_probability(source: Column, target: Column) -> Column:
    return _get_or_zero("probabilities", array(source, target))


def _build_tier_vector(value_fn: Callable[[Column], Column]) -> Column:
    return transform(lit(list(TIERS)), value_fn)


def _build_tier_matrix(cell_fn: Callable[[Column, Column], Column]) -> Column:
    """Build a tier-by-tier matrix. The explode stops Spark from recomputing it in each iteration."""
    return explode(
        array(
            _build_tier_vector(
                lambda row: _build_tier_vector(lambda column: cell_fn(row, column))
            )
        )
    )


def _multiply_matrix_vector(matrix_col: str, vector: Column) -> Column:
    def dot(row: Column) -> Column:
        return aggregate(zip_with(row, vector, operator.mul), lit(0.0), operator.add)

    return transform(matrix_col, dot)
