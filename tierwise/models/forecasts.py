"""90-day forecasts of repurchase probability and spend for active customers."""

import logging
import sys
from abc import ABC, abstractmethod
from datetime import date, timedelta

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    when,
    zeroifnull,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.functions.money import money_sum
from tierwise.operators import metrics
from tierwise.plans.scoring import ScoringPlan
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.session import run_concurrently
from tierwise.sources.extracts import Extracts
from tierwise.sources.scratch import materialize
from tierwise.sources.tables import Table
from tierwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HORIZON_DAYS = 90
MIN_EXAMPLES = 100
MAX_ITERATIONS = 200
TRAINING_SUMMARY_SCHEMA = (
    "n_examples bigint, mean_outcome double, is_fitted boolean, converged boolean"
)


def build_behaviour_features(
    extracts: Extracts, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build and materialize features per active customer at ``as_of`` and earlier cutoff dates.

    Cutoffs step back one horizon at a time, as far as both order and customer history exist. Rows
    for earlier cutoffs have ``outcome_known`` set and are labelled with the next horizon's outcome.
    Orders dated after ``as_of`` are excluded to prevent data leakage.
    """
    plan = ScoringPlan(
        extracts, _get_cutoff_dates(ScoringPlan(extracts, as_of, rules)), rules
    )
    plan.prepare("busy_contacts", "rates")
    age = col("age")
    past_age = when(age >= 0, age)
    orders = plan.distinct_orders(plan.earliest_start)
    totals = (
        plan.rates.convert(
            metrics.look_back(orders, plan.dates, plan.lookback_days, HORIZON_DAYS)
        )
        .groupBy(*metrics.CUSTOMER_SNAPSHOT_KEYS)
        .agg(
            *metrics.window_total_aggs(plan.windows),
            count(past_age).alias("n_orders"),
            F.min(past_age).alias("idle_days"),
            F.max(past_age).alias("tenure_days"),
            F.sum(exp(-past_age / 30)).alias("recent_pace"),
            F.sum(exp(-past_age / 120)).alias("steady_pace"),
            zeroifnull(avg(F.log(when(age >= 0, col("amount"))))).alias(
                "log_order_size"
            ),
            bool_or(age < 0).alias("bought_next"),
            money_sum(when(age < 0, col("amount"))).alias("volume_next"),
        )
    )
    customers = plan.roster.join(totals, list(metrics.CUSTOMER_SNAPSHOT_KEYS))
    active = metrics.select_window_totals(customers, plan.windows).filter(
        "frequency > 0"
    )
    examples = active.withColumn("outcome_known", col("snapshot_date") < as_of)
    return materialize(examples, tasks=plan.dated_tasks)


def _get_cutoff_dates(plan: ScoringPlan) -> list[date]:
    """Return the plan's date and earlier dates, one horizon apart, when customers can be active."""
    min_date_rows = run_concurrently(
        plan.extracts.spark,
        plan.order_history().agg(F.min(truncate_to_date("ordered_at"))).first,
        plan.extracts["customer_segments"].agg(F.min("loaded_on")).first,
    )
    history_days = max(
        min(
            (plan.as_of - (min_date or plan.as_of)).days
            for (min_date,) in min_date_rows
        ),
        0,
    )
    return [
        plan.as_of - timedelta(offset)
        for offset in range(0, history_days + 1, HORIZON_DAYS)
    ]


class ForecastModel(ABC):
    """Base class for logistic regression forecasts that are saved to and loaded from a warehouse.

    The saved training summary records whether a model was fitted and whether it converged.

    Args:
        min_examples: Minimum number of training examples. With fewer, or with a constant outcome,
            the mean outcome is predicted for every customer.
        max_iterations: Iteration limit. A model that has not converged is kept, with a warning.
    """

    name: str
    output: str
    penalty = 1e-3
    tolerance = 1e-4

    def __init__(
        self,
        warehouse: Warehouse,
        min_examples: int = MIN_EXAMPLES,
        max_iterations: int = MAX_ITERATIONS,
    ):
        self.min_examples = min_examples
        self.max_iterations = max_iterations
        model_dir = warehouse.path(f"models/{self.name}")
        self._model_path = f"{model_dir}/model"
        self.summary = Table(
            warehouse.spark, f"{model_dir}/summary", TRAINING_SUMMARY_SCHEMA
        )

    def train(self, customers: DataFrame) -> None:
        """Fit and save the model using the labelled rows from ``build_behaviour_features``."""
        outcome = self._outcome()
        examples = customers.filter("outcome_known").withColumn(
            "features", self._vector()
        )
        has_enough_data = (count("*") >= self.min_examples) & (
            F.min(outcome) < F.max(outcome)
        )
        n_examples, mean, can_fit = examples.agg(
            count("*"), avg(outcome), has_enough_data
        ).first()
        converged = False
        if can_fit:
            weighted_labels = posexplode(array(self._counterweight(), outcome)).alias(
                "label", "weight"
            )
            estimator = LogisticRegression(weightCol="weight", regParam=self.penalty)
            estimator.setTol(self.tolerance).setMaxIter(self.max_iterations)
            model = estimator.fit(examples.select("features", weighted_labels))
            model.write().overwrite().save(self._model_path)
            if not (converged := model.summary.totalIterations < self.max_iterations):
                log.warning(
                    "%s did not converge in %d iterations",
                    self.name,
                    self.max_iterations,
                )
        else:
            log.warning(
                "%s predicts just the mean of its %d examples", self.name, n_examples
            )
        columns = [[n_examples], [mean or 0.0], [bool(can_fit)], [converged]]
        summary = pa.table(columns, names=self.summary.schema.names)
        self.summary.replace(customers.sparkSession.createDataFrame(summary))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Score the unlabelled rows from ``build_behaviour_features`` with the saved model."""
        unlabelled = customers.filter("not outcome_known")
        summary = self.summary.read().first()
        if not summary.is_fitted:
            return unlabelled.withColumn(self.output, lit(summary.mean_outcome))
        model = LogisticRegressionModel.load(self._model_path).setProbabilityCol("")
        scored = model.transform(unlabelled.withColumn("features", self._vector()))
        forecast = self._forecast(vector_to_array(col("rawPrediction"))[1])
        return scored.select(*unlabelled.columns, forecast.alias(self.output))

    def _vector(self) -> Column:
        # Smooth the mean order interval with a prior based on the segment's recency limit, which
        # matters for customers with few orders.
        span_days = col("tenure_days") - col("idle_days")
        recency_limit = greatest("recency_limit", lit(1))
        mean_interval = (span_days + recency_limit / 2) / col("n_orders")
        cadence_features = [
            F.log("n_orders"),
            log1p("tenure_days"),
            log1p(col("idle_days") / mean_interval),
            F.log(recency_limit),
        ]
        return array_to_vector(array(*cadence_features, *self._features()))

    @abstractmethod
    def _features(self) -> list[Column]:
        """Return the model-specific features to append to the shared order cadence features."""

    @abstractmethod
    def _outcome(self) -> Column:
        """Return the target variable, which is used as the positive-class weight."""

    @abstractmethod
    def _counterweight(self) -> Column:
        """Return the negative-class weight. The model fits the log odds of the outcome to it."""

    @abstractmethod
    def _forecast(self, log_odds: Column) -> Column:
        """Convert the predicted log odds to a forecast."""


class RepurchaseForecast(ForecastModel):
    """Predicts the probability of another order within the horizon."""

    name = "repurchase"
    output = "probability"

    def _features(self) -> list[Column]:
        return [log1p(name) for name in ("idle_days", "recent_pace", "steady_pace")]

    def _outcome(self) -> Column:
        return col("bought_next").cast("double")

    def _counterweight(self) -> Column:
        return 1 - self._outcome()

    def _forecast(self, log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))


class SpendForecast(ForecastModel):
    """Predicts expected spend within the horizon as a learned multiplier on a baseline estimate.

    The baseline is order rate times typical order size. Weighting the negative class by a large
    multiple of it approximates Poisson regression (Fithian and Hastie, 2013), which keeps totals
    calibrated despite the heavy tail. Unlike Poisson regression, the fit cannot diverge because of
    a few very large orders.
    """

    name = "spend"
    output = "predicted_volume"
    multiple = 50
    penalty = ForecastModel.penalty / multiple
    tolerance = 1e-6

    def _features(self) -> list[Column]:
        log_size = col("log_order_size")
        inv_order_count = 1 / col("n_orders")
        return [
            F.log(self._counterweight()),
            log_size,
            inv_order_count,
            log_size * inv_order_count,
        ]

    def _outcome(self) -> Column:
        return greatest("volume_next", lit(0.0))

    def _counterweight(self) -> Column:
        return self.multiple * (col("steady_pace") + 0.05) * exp("log_order_size")

    def _forecast(self, log_odds: Column) -> Column:
        return least(exp(log_odds) * self._counterweight(), lit(sys.float_info.max))
