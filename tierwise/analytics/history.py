"""Customer history analytics: tier transitions, backtests, restatements and retention."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from tierwise.functions.dates import (
    truncate_to_date,
    days_before,
    is_past_midnight,
    truncate_to_month,
    is_on_or_before,
)
from tierwise.functions.display import percent
from tierwise.functions.money import money_sum
from tierwise.operators import metrics, reps
from tierwise.operators.dated import repartition_by_customer
from tierwise.operators.joins import SummaryTable
from tierwise.operators.orders import collect_order_periods, explode_with_next_period
from tierwise.operators.scores import COHORT_KEYS, CutPoints
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources.scratch import materialize
from tierwise.sources.tables import DatedTable


def compute_tier_transitions(
    snapshots: DataFrame, dates: Sequence[date], tasks: int | None = None
) -> DataFrame:
    """Return one row per customer and pair of consecutive ``dates`` on which it has snapshots.

    ``snapshot_date``, ``segment`` and ``tier_from`` come from the earlier date.

    Args:
        tasks: Number of partitions used to sort the snapshots. By default, Spark chooses.
    """
    date_index = array_position(lit(sorted(dates)), col("snapshot_date"))
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    return (
        repartition_by_customer(
            snapshots.filter(col("snapshot_date").isin(list(dates))), tasks
        )
        .withColumn("step", date_index)
        .withColumns(
            {
                "next_step": lead("step").over(customer_window),
                "tier_to": lead("tier").over(customer_window),
            }
        )
        .filter("next_step = step + 1")
        .selectExpr(
            "customer_id", "snapshot_date", "segment", "tier as tier_from", "tier_to"
        )
    )


def transition_matrix(steps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count and probability of each tier-to-tier transition, per segment.

    Args:
        extra_aggs: Additional aggregates to compute for each transition.
    """
    from_tier_total = F.sum("n_transitions").over(
        Window.partitionBy("segment", "tier_from")
    )
    return (
        steps.groupBy("segment", "tier_from", "tier_to")
        .agg(count("*").alias("n_transitions"), *extra_aggs)
        .withColumn("probability", col("n_transitions") / from_tier_total)
    )


def backtest_tiers(scored: DataFrame, holdout_metrics: DataFrame) -> DataFrame:
    """Aggregate the purchases made after scoring, per segment and tier.

    Args:
        holdout_metrics: Output of ``compute_period_metrics`` for a period after the scoring date.
    """
    n_customers = count("*")
    n_returned = count("period_orders")
    volume = money_sum("period_volume")
    return (
        scored.join(holdout_metrics, "customer_id", "left")
        .groupBy("segment", "tier")
        .agg(
            n_customers.alias("n_customers"),
            n_returned.alias("n_returned"),
            percent(n_returned, n_customers).alias("return_percent"),
            zeroifnull(F.sum("period_orders")).alias("n_orders"),
            volume.alias("volume"),
            (volume / n_customers).alias("volume_per_customer"),
        )
    )


def diff_snapshot_versions(
    versions: Mapping[str, DataFrame], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the customers that differ between two snapshot versions, with both sets of values.

    With versions 'then' and 'now', ``recency_days`` becomes ``recency_then`` and ``recency_now``.
    """
    (old_version, old_df), (new_version, new_df) = versions.items()
    values = struct(*compare_cols)
    versioned_cols = [
        col(version)[column].alias(f"{column.split('_')[0]}_{version}")
        for column in compare_cols
        for version in versions
    ]
    return (
        new_df.select("customer_id", "segment", values.alias(new_version))
        .join(
            old_df.select("customer_id", values.alias(old_version)),
            "customer_id",
            "full",
        )
        .filter(~col(old_version).eqNullSafe(col(new_version)))
        .select("customer_id", "segment", *versioned_cols)
    )


def explain_tier_letter_changes(plan: ScoringPlan) -> DataFrame:
    """Return one row per tier letter a customer gained or lost between the plan's two dates.

    The later date is also scored at the earlier date's exchange rates, in the same pass over the
    orders. ``cause`` is the first of these that applies:

    * 'segment_changed', or 'rep_changed', which applies to M only.
    * 'exchange_rates': the letter would not have changed at the old rates.
    * 'own_metric': the customer's new metric changes the letter against the old threshold.
    * 'bar_moved': its old metric does so against the new threshold, shifted by other customers.
    * 'both': neither change would have been enough alone.
    """
    comparison = _build_score_comparison(plan)
    previous, constant_fx, current = map(col, ("was", "steady", "now"))

    def build_letter_change(letter: str) -> Column:
        def has_letter(state: Column) -> Column:
            return state["tier"].contains(letter)

        def explains_change(metric_state: Column, threshold_state: Column) -> Column:
            meets_threshold = (
                metric_state[f"{letter}_figure"] >= threshold_state[f"{letter}_bar"]
            )
            return coalesce(meets_threshold, lit(False)) == has_letter(current)

        cause = (
            when(previous["segment"] != current["segment"], "segment_changed")
            .when(
                (previous["rep_name"] != current["rep_name"]) & (letter == "M"),
                "rep_changed",
            )
            .when(has_letter(constant_fx) != has_letter(current), "exchange_rates")
            .when(
                (previous["active"] != current["active"])
                | explains_change(constant_fx, previous),
                "own_metric",
            )
            .when(explains_change(previous, constant_fx), "bar_moved")
            .otherwise("both")
        )
        change = when(has_letter(current) > has_letter(previous), "gained").when(
            has_letter(current) < has_letter(previous), "lost"
        )
        return struct(
            lit(letter).alias("letter"), change.alias("change"), cause.alias("cause")
        )

    return comparison.select(
        "customer_id",
        "now.segment",
        previous["tier"].alias("tier_prev"),
        "now.tier",
        inline(array(*map(build_letter_change, "RFM"))),
    ).filter("change is not null")


def _build_score_comparison(plan: ScoringPlan) -> DataFrame:
    """Return each customer's metrics and thresholds in three versions, one struct column each.

    ``was`` is the earlier date, ``now`` is the later date, and ``steady`` is the later date at the
    earlier date's exchange rates.
    """
    earlier_date, later_date = plan.dates
    snapshot_date = col("snapshot_date")
    version = col("version")
    versions = explode(
        when(snapshot_date == earlier_date, lit(["was"])).otherwise(
            lit(["steady", "now"])
        )
    )

    def use_later_date_for(*version_names: str) -> Column:
        return when(version.isin(*version_names), later_date).otherwise(earlier_date)

    plan.prepare("busy_contacts", "rates")
    orders = plan.distinct_orders(plan.earliest_start)
    orders = metrics.look_back(orders, plan.dates, plan.lookback_days)
    orders = orders.withColumn("version", versions).withColumn(
        "sequence", metrics.order_sort_key()
    )
    converted = plan.rates.convert(
        orders.withColumn("snapshot_date", use_later_date_for("now"))
    )
    cut_points = _score_versions(
        plan,
        versions,
        converted.withColumn("snapshot_date", use_later_date_for("steady", "now")),
    )

    scored = cut_points.score()
    cohort_keys = ["version", "segment"]
    frequent_by_cohort = scored.filter("is_frequent").groupBy(*cohort_keys)
    frequency_thresholds = frequent_by_cohort.agg(F.min("frequency").alias("F_bar"))
    spend_thresholds = cut_points.thresholds().selectExpr(
        *cohort_keys, "rep_name", "threshold as M_bar"
    )
    scored = SummaryTable.of(frequency_thresholds).attach_to(
        scored, cohort_keys, "left"
    )
    scored = SummaryTable.of(spend_thresholds).attach_to(
        scored, [*cohort_keys, "rep_name"], "left"
    )
    state = expr(
        "struct(segment, rep_name, active, tier, -recency_days as R_figure,"
        " -recency_limit as R_bar, frequency as F_figure, F_bar, monetary as M_figure, M_bar)"
    )
    return scored.groupBy("customer_id").agg(
        *[
            F.max(when(version == name, state)).alias(name)
            for name in ("was", "steady", "now")
        ]
    )


def _score_versions(
    plan: ScoringPlan, versions: Column, dated_orders: DataFrame
) -> CutPoints:
    """Score the roster once per ``version``, using the orders tagged with that version."""
    roster = reps.with_own_rep(plan.roster, plan.extracts["contacts"])
    keys = [*metrics.CUSTOMER_SNAPSHOT_KEYS, "version"]
    customer_metrics = metrics.with_metrics(
        roster.withColumn("version", versions), dated_orders, plan.windows, keys
    )
    customers = reps.assign_reps(customer_metrics, plan.extracts["reps"])
    materialized = materialize(customers.drop("last_order_at"), tasks=plan.dated_tasks)
    return CutPoints(
        materialized, [plan.rules.spend_quantile], cohort=[*COHORT_KEYS, "version"]
    )


def compute_threshold_changes(thresholds: DatedTable) -> DataFrame:
    """Compare each stored spend threshold with the previous date's for the same rep and segment.

    The previous date is taken from the whole table, so a portfolio absent on that date is 'new'.
    Thresholds are compared at five decimals so that rounding noise is not reported as a change.
    """
    dates = thresholds.dates()
    portfolio_keys = ["rep_name", "segment"]
    thresholds_df = thresholds.read()
    date_index = array_position(lit(dates).cast("array<date>"), col("snapshot_date"))
    previous_date = get(lit(dates).cast("array<date>"), (date_index - 2).cast("int"))
    previous_df = thresholds_df.selectExpr(
        "snapshot_date as previous_date",
        *portfolio_keys,
        "threshold as threshold_prev",
        "n_active as n_active_prev",
    )
    new, old = (
        col(name).try_cast("decimal(37,5)") for name in ("threshold", "threshold_prev")
    )
    change = (new - old).cast("double")
    movement = when(old.isNull(), "new").when(new > old, "up").when(new < old, "down")
    return (
        thresholds_df.withColumn("previous_date", previous_date)
        .join(previous_df, ["previous_date", *portfolio_keys], "left")
        .select(
            *thresholds_df.columns,
            "previous_date",
            "threshold_prev",
            "n_active_prev",
            change.alias("threshold_change"),
            try_divide(100 * change, F.abs(old).cast("double")).alias("change_percent"),
            movement.otherwise("stable").alias("movement"),
        )
    )


def restate_late_orders(plan: ScoringPlan) -> DataFrame:
    """Return the snapshot changes caused by orders recorded after the plan's as-of date.

    The original and restated versions are scored together, in a single pass over the orders.
    """
    all_versions = lit(["then", "now"])
    order_versions = when(
        is_on_or_before("recorded_at", plan.as_of), all_versions
    ).otherwise(lit(["now"]))
    orders = plan.dated_orders.withColumn("version", explode(order_versions))
    scored = _score_versions(plan, explode(all_versions), orders).score()
    versions = {name: scored.filter(col("version") == name) for name in ("then", "now")}
    return diff_snapshot_versions(
        versions, ["recency_days", "frequency", "monetary", "tier"]
    )


def daily_active_customers(plan: ScoringPlan, start_date: date) -> DataFrame:
    """Count active and recent customers per segment and day, from ``start_date`` to the as-of date.

    Each purchase defines an active and a recent interval, both ending before the next purchase.
    Intervals become +1/-1 deltas at their endpoints, which are summed cumulatively over the
    calendar, so the work does not grow with the number of days reported.
    """
    orders = plan.qualifying(since=days_before(start_date, plan.lookback_days))
    purchase = struct(
        truncate_to_date("ordered_at").alias("day"),
        is_past_midnight("ordered_at").cast("int").alias("grace"),
    )
    purchases = explode_with_next_period(
        collect_order_periods(orders, plan.extracts["contacts"], purchase).join(
            plan.roster, "customer_id"
        )
    )

    # Days are offsets from ``start_date``. An order after midnight is 0 days old on the next day.
    last_day = (plan.as_of - start_date).days
    purchase_day = datediff("mark.day", lit(start_date)).cast("long")
    interval_start = greatest(purchase_day, lit(0))
    next_purchase_day = datediff("next_mark.day", lit(start_date))
    active_end = least(
        purchase_day + col("window_days") + 1, next_purchase_day, lit(last_day + 1)
    )
    recent_end = least(
        purchase_day + col("recency_limit") + col("mark.grace") + 1, active_end
    )

    def build_delta(day: Column, active_delta: int, recent_delta: int) -> Column:
        delta_cols = lit(active_delta).alias("n_active"), lit(recent_delta).alias(
            "n_recent"
        )
        return struct(greatest(day, interval_start).alias("day"), *delta_cols)

    endpoints = array(
        build_delta(interval_start, 1, 1),
        build_delta(active_end, -1, 0),
        build_delta(recent_end, 0, -1),
    )
    deltas = purchases.filter(active_end > 0).select("segment", inline(endpoints))
    customers = plan.roster.selectExpr("segment", "0 as day", "1 as n_customers")
    calendar = plan.extracts["segment_policy"].select(
        "segment", explode(sequence(lit(0), lit(last_day))).alias("day")
    )

    count_cols = ("n_customers", "n_active", "n_recent")
    cumulative_window = Window.partitionBy("segment").orderBy("day")
    return (
        deltas.unionByName(customers, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("segment", "day")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .filter(col("day") <= last_day)
        .select(
            "segment",
            date_add(lit(start_date), col("day").cast("int")).alias("as_of"),
            *[F.sum(name).over(cumulative_window).alias(name) for name in count_cols],
        )
    )


def cohort_retention(plan: ScoringPlan) -> DataFrame:
    """Compute monthly retention per segment for cohorts defined by first purchase month."""
    order_months = collect_order_periods(
        plan.order_history(), plan.extracts["contacts"], truncate_to_month("ordered_at")
    )

    def months_since_cohort(month: Column) -> Column:
        cohort_month = col("cohort_month")
        years = year(month) - year(cohort_month)
        return (years * 12 + F.month(month) - F.month(cohort_month)).cast("long")

    # One row per cohort, with a map of at most one entry per calendar month.
    cohorts = (
        order_months.join(plan.roster, "customer_id")
        .select("segment", col("marks")[0].alias("cohort_month"), explode("marks"))
        .groupBy(
            "segment", "cohort_month", months_since_cohort(col("col")).alias("age")
        )
        .count()
        .groupBy("segment", "cohort_month")
        .agg(map_from_entries(collect_list(struct("age", "count"))).alias("buyers"))
    )
    month_offsets = sequence(lit(0), months_since_cohort(lit(plan.as_of)))
    return (
        cohorts.withColumn("months_since", explode(month_offsets))
        .withColumn("cohort_size", col("buyers")[0])
        .withColumn("n_buyers", zeroifnull(try_element_at("buyers", "months_since")))
        .withColumn("retained_percent", percent("n_buyers", "cohort_size"))
        .drop("buyers")
    )


def find_lapses(purchase_days: DataFrame, as_of: date) -> DataFrame:
    """Return purchase days followed by a gap longer than the customer's ``recency_limit``."""
    gap_days = datediff(coalesce("next_mark", lit(as_of)), "mark").cast("long")
    return (
        explode_with_next_period(purchase_days)
        .filter(gap_days > col("recency_limit"))
        .select(
            "customer_id",
            col("mark").alias("last_purchase"),
            "segment",
            col("next_mark").alias("returned_on"),
            gap_days.alias("silent_days"),
        )
    )
