"""Forecasting, clustering and classification queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tierwise.analytics.history import compute_tier_transitions, transition_matrix
from tierwise.functions.money import money_sum
from tierwise.models import markov
from tierwise.models.clusters import (
    FEATURE_COLUMNS,
    ClusterModel,
    compute_cluster_transitions,
)
from tierwise.models.forecasts import (
    ForecastModel,
    RepurchaseForecast,
    SpendForecast,
    build_behaviour_features,
)
from tierwise.models.lifetimes import estimate_alive_probabilities
from tierwise.models.segment_suggestion import suggest_segments
from tierwise.operators.portfolio import compute_period_metrics
from tierwise.queries.common import DEFAULT_CONFIG, Setup

STEPS_PER_YEAR = 24
DISCOUNT_PER_STEP = 0.98


def tier_mix_forecast(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast each segment's tier mix over the next year from historical transition rates."""
    plan = config.plan(spark, sf_dir, config.half_year)
    transitions = transition_matrix(
        compute_tier_transitions(plan.scored, plan.dates, plan.dated_tasks)
    )
    current_scores = plan.scored.filter(col("snapshot_date") == config.as_of)
    return markov.forecast_tier_mix(current_scores, transitions, STEPS_PER_YEAR)


def tier_lifetime_value(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each customer's discounted lifetime value from tier transitions and revenue."""
    plan = config.plan(spark, sf_dir, config.half_year)
    steps = compute_tier_transitions(plan.scored, plan.dates, plan.dated_tasks)
    steps = markov.with_step_revenue(
        steps, plan.order_facts, plan.dates, plan.dated_tasks
    )
    transitions = transition_matrix(steps, money_sum("earned").alias("earned"))
    current_scores = plan.scored.filter(col("snapshot_date") == config.as_of)
    return markov.compute_lifetime_values(
        current_scores, transitions, DISCOUNT_PER_STEP
    )


def customer_clusters(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Train and save a model, then assign active customers to its eight behaviour clusters."""
    active_customers = config.plan(spark, sf_dir).stored_metrics.filter("active")
    model = ClusterModel(config.warehouse(spark))
    model.train(active_customers)
    return model.assign(active_customers).select(
        "customer_id", *FEATURE_COLUMNS, "cluster_id"
    )


def cluster_migration(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Compare active customers' clusters a quarter ago and now, using the model trained then."""
    plan = config.plan(spark, sf_dir, config.trial_date)
    warehouse = config.warehouse(spark)
    active_customers = plan.stored_metrics.filter("active")
    ClusterModel(warehouse).train(active_customers)
    transitions = compute_cluster_transitions(
        plan.extracts, warehouse, config.trial_date, config.as_of, config.rules
    )
    return transitions.limit(0) if active_customers.isEmpty() else transitions


def repurchase_model(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each active customer's repurchase probability and outcome in the 90-day backtest."""
    return _run_backtest(spark, sf_dir, config, RepurchaseForecast).selectExpr(
        "customer_id",
        "segment",
        "probability",
        "period_orders is not null as repurchased",
    )


def spend_forecast(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each active customer's predicted and actual volume in the 90-day backtest."""
    actual_volume = greatest("period_volume", lit(0.0)).alias("actual_volume")
    backtest = _run_backtest(spark, sf_dir, config, SpendForecast)
    return backtest.select(
        "customer_id", "segment", "monetary", "predicted_volume", actual_volume
    )


def segment_suggestion(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Predict each buyer's segment from the order behaviour of the other segmented customers."""
    return suggest_segments(config.plan(spark, sf_dir))


def alive_probability(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the probability that each buyer has not churned, given its purchase history."""
    return estimate_alive_probabilities(
        config.plan(spark, sf_dir).purchase_days, config.as_of
    )


def _run_backtest(
    spark: SparkSession, folder: str, config: Setup, kind: type[ForecastModel]
) -> DataFrame:
    """Train and save a model as of the backtest cutoff, and join its predictions to the actuals."""
    plan = config.plan(spark, folder)
    features = build_behaviour_features(plan.extracts, config.trial_date, config.rules)
    model = kind(config.warehouse(spark))
    model.train(features)
    actuals = compute_period_metrics(plan.order_facts, *config.trial_period)
    return model.predict(features).join(actuals, "customer_id", "left")
