"""Data quality checks on the extracts, and the impact of data issues on scoring."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    when,
    zeroifnull,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.functions.display import percent
from tierwise.functions.money import MONEY_SCALE_FACTOR, money_sum, to_money_units
from tierwise.operators import orders
from tierwise.operators.joins import HotKeys
from tierwise.operators.order_statistics import compute_exact_quantiles
from tierwise.operators.rates import get_latest_rates
from tierwise.operators.segments import with_policy
from tierwise.plans.scoring import ScoringPlan
from tierwise.sources.extracts import Extracts
from tierwise.sources.schemas import ENTITY_TABLES
from tierwise.sources.scratch import materialize


def audit_sources(extracts: Extracts) -> DataFrame:
    """Count duplicates, nulls and referential integrity violations, one row per check.

    Raises ``SchemaMismatchError`` if a table lacks its declared columns and types.
    """
    extracts.check(
        "sales_orders", "customer_segments", "segment_policy", *ENTITY_TABLES.values()
    )
    sales = extracts["sales_orders"]
    contacts = extracts["contacts"]
    row_count = count("*")
    summed_row_count = F.sum("count")

    def count_failures(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    def count_duplicates(key: str) -> Column:
        return count(key) - count_distinct(key)

    is_unmatched = col("link").isNotNull() & col("target").isNull()
    results = [
        _summarize_checks(
            sales,
            row_count,
            repeated_order=count_duplicates("order_id"),
            missing_time=row_count - count("ordered_at"),
            missing_amount=row_count - count("amount"),
        ),
        *[
            _summarize_checks(
                _join_key_counts(
                    sales, f"{entity}_id", extracts[table], f"{entity}_id"
                ),
                summed_row_count,
                **{f"unknown_{entity}": count_failures(is_unmatched)},
            )
            for entity, table in ENTITY_TABLES.items()
        ],
        _summarize_checks(
            _join_key_counts(contacts, "parent_id", contacts, "contact_id"),
            summed_row_count,
            unknown_parent=count_failures(is_unmatched),
            nested_parent=count_failures(col("parent_id") != col("target")),
        ),
        _summarize_checks(
            with_policy(extracts["customer_segments"], extracts["segment_policy"]),
            row_count,
            repeated_customer=count_duplicates("customer_id"),
            no_policy=count_if(~col("has_policy")),
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def count_drop_reasons(plan: ScoringPlan) -> DataFrame:
    """Count the order rows that each rule drops, and those that are scored, per company.

    Rows are pre-aggregated by contact and then by customer before each join to avoid skew.
    """
    age_days = datediff(lit(plan.as_of), truncate_to_date("ordered_at"))
    pre_join_outcome = (
        when(~coalesce(orders.is_confirmed(plan.rules), lit(False)), "not_confirmed")
        .when(~orders.is_in_scope(plan.rules), "other_company")
        .when(age_days.isNull(), "no_time")
        .when(age_days < 0, "future")
        .when(age_days > plan.lookback_days, "too_old")
        .when(col("contact_id").isNull(), "no_contact")
    )
    shortest_window = coalesce(
        *[when(age_days <= days, days) for days in plan.windows], lit(0)
    )
    group_keys = ["company_id", "early_outcome", "shortest_window"]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_orders")]

    by_contact = (
        plan.extracts["sales_orders"]
        .withColumns(
            {"early_outcome": pre_join_outcome, "shortest_window": shortest_window}
        )
        .withColumn(
            "contact_id", when(col("early_outcome").isNull(), col("contact_id"))
        )
        .groupBy("contact_id", *group_keys)
        .agg(count("*").alias("n_rows"), count_distinct("order_id").alias("n_orders"))
    )
    post_join_outcome = (
        when(col("segment").isNull(), "no_segment")
        .when(~col("has_policy"), "no_policy")
        .when(col("shortest_window") > col("window_days"), "before_window")
        .otherwise("scored")
    )
    return (
        orders.with_customer_id(by_contact, plan.extracts["contacts"])
        .groupBy("customer_id", *group_keys)
        .agg(*sum_aggs)
        .join(plan.listed, "customer_id", "left")
        .groupBy(
            "company_id", coalesce("early_outcome", post_join_outcome).alias("outcome")
        )
        .agg(*sum_aggs)
    )


def unsegmented_buyers(plan: ScoringPlan) -> DataFrame:
    """Return buyers that are not scored because their segment is missing or has no policy."""
    buyers = (
        plan.convert(plan.distinct_orders())
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            F.max("ordered_at").alias("last_order_at"),
            money_sum("amount", "copies").alias("volume"),
        )
    )
    reason = (
        when(col("has_policy").isNull(), "no_entry")
        .when(col("segment").isNull(), "no_segment")
        .when(~col("has_policy"), "no_policy")
    )
    return (
        buyers.join(plan.listed, "customer_id", "left")
        .withColumn("reason", reason)
        .filter("reason is not null")
        .select(
            "customer_id", "reason", "segment", "n_orders", "last_order_at", "volume"
        )
    )


def find_amount_outliers(
    distinct_facts: DataFrame, factor: int = 20, min_orders: int = 5
) -> DataFrame:
    """Return orders above ``factor`` times the exact median of their customer's positive orders.

    Most medians are computed with a window function. The few hot-key customers use a distributed
    quantile search instead, so that their orders are never shuffled to a single task.
    """
    positive_orders = distinct_facts.filter("amount > 0").select(
        "order_id", "customer_id", "amount"
    )
    positive_orders = materialize(positive_orders).withColumn(
        "units", to_money_units(col("amount"))
    )

    def with_window_median(df: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("customer_id")
        return df.withColumns(
            {
                "n": count("*").over(customer_window),
                "median": F.median("units").over(customer_window),
            }
        )

    is_hot_key = HotKeys(positive_orders, "customer_id").is_hot
    if is_hot_key is None:
        orders_with_median = with_window_median(positive_orders)
    else:
        hot_key_orders = positive_orders.filter(is_hot_key)
        medians = compute_exact_quantiles(
            hot_key_orders, ["customer_id"], "units", {"median": 0.5}
        )
        orders_with_median = with_window_median(
            positive_orders.filter(~is_hot_key)
        ).unionByName(medians.attach_to(hot_key_orders, ["customer_id"]))

    median = col("median")
    return orders_with_median.filter(
        (col("n") >= min_orders) & (col("units") > factor * median)
    ).select(
        "order_id",
        "customer_id",
        "amount",
        (median / MONEY_SCALE_FACTOR).alias("median_amount"),
        col("n").alias("n_orders"),
    )


def compute_fx_rate_exposure(
    plan: ScoringPlan, stale_after_days: int = 31
) -> DataFrame:
    """Return the lookback volume and exchange rate status for each order currency.

    Scoring silently defaults an unusable rate to 1. ``rate_status`` flags these cases:
    'no_currency' on the order, 'no_quote' (correct only for the base currency) or 'blank_quote'
    (the latest rate is null or zero). A usable quote is 'quoted', or 'stale' if it is older than
    ``stale_after_days``.
    """
    extracts = plan.extracts
    volumes = (
        plan.convert(plan.qualifying())
        .groupBy("currency_id")
        .agg(count("*").alias("n_rows"), money_sum("amount").alias("volume"))
    )
    raw_rates = extracts["fx_rates"].select("rate_id", col("rate").alias("entered"))
    latest_rates = get_latest_rates(
        extracts["fx_rates"], [plan.as_of], plan.rules
    ).join(raw_rates, "rate_id")
    age_days = datediff(lit(plan.as_of), "rate_date").cast("long")
    status = (
        when(col("currency_id").isNull(), "no_currency")
        .when(col("rate_id").isNull(), "no_quote")
        .when((col("entered") != 0) & (age_days > stale_after_days), "stale")
        .when(col("entered") != 0, "quoted")
        .otherwise("blank_quote")
    )
    return (
        volumes.join(latest_rates, "currency_id", "left")
        .join(extracts["currencies"], "currency_id", "left")
        .select(
            "currency_id",
            "code",
            status.alias("rate_status"),
            age_days.alias("rate_age_days"),
            "n_rows",
            "volume",
        )
    )


def compute_entry_lag(sales: DataFrame, wait_days: Sequence[int]) -> DataFrame:
    """Compute each company's share of orders recorded within each of ``wait_days`` of ordering.

    This shows how long to wait before scoring or rerunning a date to get a complete snapshot.
    """
    lag = datediff(
        truncate_to_date("recorded_at"), truncate_to_date("ordered_at")
    ).alias("lag")
    n_orders = F.sum("n")
    n_entered = F.sum((col("lag") <= col("days_waited")).cast("long") * col("n"))
    return (
        sales.groupBy("company_id", lag)
        .agg(count_distinct("order_id").alias("n"))
        .withColumn("days_waited", explode(lit(list(wait_days)).cast("array<long>")))
        .groupBy("company_id", "days_waited")
        .agg(
            n_orders.alias("n_orders"),
            n_entered.alias("n_entered"),
            percent(n_entered, n_orders).alias("entered_percent"),
        )
    )


def _join_key_counts(
    df: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    """Count rows per foreign key (``link``) and left join the dimension on its key (``target``)."""
    key_counts = df.groupBy(col(foreign_key).alias("link")).count()
    targets = dimension.withColumnRenamed(primary_key, "target")
    return key_counts.join(targets, col("link") == col("target"), "left")


def _summarize_checks(
    df: DataFrame, n_rows: Column, **failure_counts: Column
) -> DataFrame:
    agg_exprs = {"n_rows": n_rows, **failure_counts}
    totals = df.agg(*[zeroifnull(expr).alias(name) for name, expr in agg_exprs.items()])
    checks = totals.unpivot("n_rows", list(failure_counts), "check_name", "n_failed")
    return checks.select("check_name", "n_rows", "n_failed")
