"""Validate models against brute-force references, known parameters and held-out outcomes."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_queries,
    rows_of,
    fetch_sql_rows,
    fetch_sql_table,
    create_materialized_df,
    to_pandas,
)
from tests.worked_example import AS_OF, make_order
from tierwise import Extracts, ScoringPlan
from tierwise.functions.dates import is_on_or_before
from tierwise.functions.tiers import TIERS
from tierwise.models.clusters import FEATURE_COLUMNS, CENTROID_COLUMNS, ClusterModel
from tierwise.models.forecasts import (
    RepurchaseForecast,
    SpendForecast,
    build_behaviour_features,
)
from tierwise.models.lifetimes import PARAMETER_NAMES, estimate_alive_probabilities
from tierwise.models.segment_suggestion import suggest_segments
from tierwise.queries import models
from tierwise.queries.common import DEFAULT_CONFIG
from tierwise.sources.schemas import EXTRACT_SCHEMAS

METRICS_SCHEMA = (
    "customer_id bigint, recency_days bigint, frequency bigint, monetary double"
)
TRIAL_DATE = DEFAULT_CONFIG.trial_date
TRIAL_OUTCOMES_SQL = "FROM $trial_outcomes"


@pytest.fixture
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def to_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


@parametrize_queries("tier_lifetime_value")
def test_lifetime_values_match_markov_chain_solution(outcome):
    transitions = fetch_sql_table(outcome.folder, "FROM $step_earnings")
    expected = {}
    for segment, group in transitions.groupby("segment"):
        probabilities = pd.crosstab(
            group["tier_from"], group["tier_to"], normalize="index"
        )
        probabilities = probabilities.reindex(
            index=TIERS, columns=TIERS, fill_value=0.0
        )
        mean_revenue = (
            group.groupby("tier_from")["earned"].mean().reindex(TIERS, fill_value=0.0)
        )
        lifetime_values = np.linalg.solve(
            np.eye(len(TIERS)) - 0.98 * probabilities, mean_revenue
        )
        expected |= {
            (segment, tier): values
            for tier, *values in zip(TIERS, mean_revenue, lifetime_values)
        }

    actual = outcome.rows
    customers = fetch_sql_rows(
        outcome.folder, "SELECT customer_id, segment, tier FROM $rfm_snapshot"
    )
    assert_same_rows([row[:3] for row in actual], customers)
    for _, segment, tier, *values in actual:
        assert values == pytest.approx(
            expected.get((segment, tier), [0, 0]), rel=1e-9, abs=1e-7
        )


@parametrize_queries("customer_clusters")
def test_clusters_use_standardised_log_features(outcome):
    expected_sql = "FROM $standardised_metrics"
    result = outcome.table
    assert result["cluster_id"].between(0, 7).all()
    assert_same_rows(
        to_tuples(result, "customer_id", *FEATURE_COLUMNS),
        fetch_sql_rows(outcome.folder, expected_sql),
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_converge_with_low_inertia(spark, data_dir, size):
    result = to_pandas(models.customer_clusters(spark, str(data_dir / size)))
    points = result[list(FEATURE_COLUMNS)].to_numpy()
    centroids = result.groupby("cluster_id")[list(FEATURE_COLUMNS)].mean()
    distances = ((points[:, np.newaxis] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == result["cluster_id"]).mean() >= 0.97
    assert (
        distances[result.index, result["cluster_id"]].sum() <= 0.27 * (points**2).sum()
    )


@pytest.mark.parametrize("size", [1, 2, 3])
def test_fewer_customers_than_clusters_yields_singleton_clusters(
    spark, warehouse, size
):
    customers = create_materialized_df(
        spark, METRICS_SCHEMA, [(key, 9 * key, 1, key * key) for key in range(size)]
    )
    ClusterModel(warehouse).train(customers)
    assert set(to_pandas(ClusterModel(warehouse).assign(customers))["cluster_id"]) == {
        *range(size)
    }


def test_saved_cluster_model_assigns_new_customers(spark, warehouse):
    training_rows = [(key, 5, 1 + 50 * (key % 2), 0.1) for key in range(9)]
    ClusterModel(warehouse).train(
        create_materialized_df(spark, METRICS_SCHEMA, training_rows)
    )
    scoring_df = create_df(
        spark, METRICS_SCHEMA, [*training_rows[:2], (20, 9, 2, -7.0), (21, 0, 45, 3.0)]
    )
    result = to_pandas(ClusterModel(warehouse).assign(scoring_df))
    assert list(result["cluster_id"]) == [0, 1, 0, 1]
    assert set(result["r_z"]) == set(result["m_z"]) == {0}


@parametrize_queries("cluster_migration")
def test_cluster_migration_assigns_both_dates_to_nearest_baseline_centroid(outcome):
    result = outcome.table
    baseline, current = (result[result["as_of"] == day] for day in (TRIAL_DATE, AS_OF))
    baseline_sql = f"WITH run_dates AS (SELECT DATE '{TRIAL_DATE}' AS snapshot_date)"
    baseline_sql += " FROM $standardised_metrics"
    assert_same_rows(
        to_tuples(baseline, "customer_id", *FEATURE_COLUMNS),
        fetch_sql_rows(outcome.folder, baseline_sql),
    )
    active_customers = fetch_sql_rows(
        outcome.folder, "SELECT customer_id FROM $customer_metrics WHERE active"
    )
    assert_same_rows(to_tuples(current, "customer_id"), active_customers)

    previous_clusters = current["customer_id"].map(
        dict(to_tuples(baseline, "customer_id", "cluster_id"))
    )
    assert list(current["cluster_prev"].astype("Int64")) == list(
        previous_clusters.astype("Int64")
    )
    assert baseline["cluster_prev"].isna().all()
    points, assigned_centroids = (
        result[list(cols)].to_numpy(float)
        for cols in (FEATURE_COLUMNS, CENTROID_COLUMNS)
    )
    for centroid in np.unique(assigned_centroids, axis=0):
        assigned_dist, other_dist = (
            ((points - target) ** 2).sum(axis=1)
            for target in (assigned_centroids, centroid)
        )
        assert (assigned_dist <= other_dist + 1e-9).all()


def test_unconverged_models_are_saved_and_logged(spark, data_dir, warehouse, caplog):
    plan = ScoringPlan(Extracts(spark, data_dir / "sf0.01"), AS_OF)
    features = build_behaviour_features(plan.extracts, AS_OF)
    for model_cls in (RepurchaseForecast, SpendForecast):
        model = model_cls(warehouse, max_iterations=1)
        model.train(features)
        assert rows_of(model.summary.read().select("is_fitted", "converged")) == [
            (True, False)
        ]
        assert to_pandas(model.predict(features))[model_cls.output].nunique() > 100
    ClusterModel(warehouse).train(plan.stored_metrics.where("active"), max_iterations=1)
    estimate_alive_probabilities(plan.purchase_days, AS_OF, max_steps=1)
    assert caplog.text.count("did not converge in 1 ") == 4


def test_training_data_covers_every_complete_period(example):
    orders = create_df(
        example.spark,
        EXTRACT_SCHEMAS["sales_orders"],
        [make_order(1, "2023-01-07", 10, 5)],
    )
    labelled_df = build_behaviour_features(
        example.replacing(sales_orders=orders), AS_OF
    ).where("outcome_known")
    assert_same_rows(
        labelled_df[["snapshot_date"]],
        [(AS_OF - timedelta(90 * n),) for n in range(1, 7)],
    )


def test_segment_classifier_trains_on_twenty_labelled_buyers(example):
    buyer_ids = range(1000, 1020)
    tables = {
        "sales_orders": [
            make_order(n, "2024-06-01", n, n * 1000 if n % 2 else n / 100)
            for n in buyer_ids
        ],
        "customer_segments": [
            (n, n, "", "AB"[n % 2], date(2024, 1, 1)) for n in buyer_ids
        ],
    }
    dfs = {
        name: create_df(example.spark, EXTRACT_SCHEMAS[name], rows)
        for name, rows in tables.items()
    }
    result = to_pandas(suggest_segments(ScoringPlan(example.replacing(**dfs), AS_OF)))
    assert (
        len(result) == 20 and (result["suggested_segment"] == result["segment"]).all()
    )


@pytest.mark.parametrize(
    "query, forecast, limit",
    [
        ("repurchase_model", "probability", 1),
        ("spend_forecast", "predicted_volume", 1e12),
    ],
)
def test_forecast_output_includes_actual_outcomes(outcome, forecast, limit):
    result = outcome.table
    observed_columns = [name for name in result.columns if name != forecast]
    expected = fetch_sql_table(outcome.folder, TRIAL_OUTCOMES_SQL)
    assert_same_rows(
        to_tuples(result, *observed_columns), to_tuples(expected, *observed_columns)
    )
    assert result[forecast].between(0, limit).all()


def test_repurchase_model_beats_constant_and_recency_baselines(spark, large_sample):
    result = to_pandas(
        models.repurchase_model(spark, large_sample).orderBy("customer_id")
    )
    labels = result["repurchased"]

    def roc_auc(score: pd.Series) -> float:
        return (score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    recency = fetch_sql_table(large_sample, TRIAL_OUTCOMES_SQL)["recency_days"]
    assert ((result["probability"] - labels) ** 2).mean() < 0.75 * labels.var(ddof=0)
    assert roc_auc(result["probability"]) > roc_auc(-recency)


def test_spend_forecast_matches_total_and_ranks_better_than_past_spend(
    spark, large_sample
):
    result = to_pandas(models.spend_forecast(spark, large_sample))

    def top_quintile_volume(rank_col: str) -> float:
        return result.nlargest(math.ceil(len(result) / 5), rank_col)[
            "actual_volume"
        ].sum()

    assert result["predicted_volume"].sum() == pytest.approx(
        result["actual_volume"].sum(), rel=0.15
    )
    assert top_quintile_volume("predicted_volume") > top_quintile_volume("monetary")


def test_future_orders_do_not_leak_into_features(spark, awkward_dir):
    extracts = Extracts(spark, awkward_dir)
    past_orders = extracts["sales_orders"].where(
        is_on_or_before("ordered_at", TRIAL_DATE)
    )
    expected = build_behaviour_features(
        extracts.replacing(sales_orders=past_orders), TRIAL_DATE
    )
    assert_same_rows(build_behaviour_features(extracts, TRIAL_DATE), rows_of(expected))


@pytest.mark.parametrize("kind", [RepurchaseForecast, SpendForecast])
def test_insufficient_training_data_falls_back_to_constant(example, warehouse, kind):
    features = build_behaviour_features(example, AS_OF)
    kind(warehouse).train(features)
    predictions = to_pandas(kind(warehouse).predict(features))[kind.output]
    assert len(predictions) == 9 and predictions.nunique() == 1 and predictions[0] > 0


@parametrize_queries("segment_suggestion")
def test_every_buyer_gets_a_suggestion(outcome):
    result = outcome.table
    buyers_sql = "FROM $labelled_buyers"
    assert_same_rows(
        to_tuples(result, "customer_id", "segment"),
        fetch_sql_rows(outcome.folder, buyers_sql),
    )
    policy = fetch_sql_table(outcome.folder, "FROM segment_policy")
    assert result["suggested_segment"].isin(policy["segment"]).all()
    assert result["confidence"].between(0, 1).all()


def test_suggestions_are_accurate_and_calibrated_without_label_leakage(spark, data_dir):
    def get_suggestions(extracts):
        return to_pandas(suggest_segments(ScoringPlan(extracts, AS_OF))).set_index(
            "customer_id"
        )

    extracts = Extracts(spark, data_dir / "sf0.01")
    result = get_suggestions(extracts).dropna()
    accuracy = (result["segment"] == result["suggested_segment"]).mean()
    assert accuracy > result["segment"].value_counts(normalize=True).max() + 0.2
    assert result["confidence"].mean() == pytest.approx(accuracy, abs=0.08)

    customer_id = result.index[result["segment"] != "trades"].min().item()
    new_segment = when(col("customer_id") == customer_id, "trades").otherwise(
        col("segment")
    )
    relabelled_df = extracts["customer_segments"].withColumn("segment", new_segment)
    new_suggestion = get_suggestions(
        extracts.replacing(customer_segments=relabelled_df)
    ).loc[customer_id]
    assert (
        new_suggestion["suggested_segment"]
        == result.loc[customer_id, "suggested_segment"]
    )
    assert new_suggestion["confidence"] == pytest.approx(
        result.loc[customer_id, "confidence"], abs=1e-9
    )


def test_sole_labelled_buyer_gets_no_suggestion(spark, example):
    segments_df = create_df(
        spark, EXTRACT_SCHEMAS["customer_segments"], [(1, 1, "", "B", date(2023, 1, 1))]
    )
    result = suggest_segments(
        ScoringPlan(example.replacing(customer_segments=segments_df), AS_OF)
    )
    assert set(rows_of(result.drop("customer_id"))) == {
        ("B", None, None),
        (None, "B", 1.0),
    }


def mean_log_likelihood(buyers: pd.DataFrame, r, alpha, a, b) -> float:
    """Return the mean BG/NBD log-likelihood, following the published formula term by term."""

    def log_beta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    total = 0.0
    for x, t_x, age in to_tuples(buyers, "x", "t_x", "age_days"):
        alive_term = log_beta(a, b + x) - (r + x) * math.log(alpha + age)
        churned_term = (
            log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + t_x)
            if x
            else -math.inf
        )
        common_term = (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        total += common_term + np.logaddexp(alive_term, churned_term)
    return total / len(buyers)


@parametrize_queries("alive_probability")
def test_alive_probabilities_use_maximum_likelihood_fit(outcome):
    result = outcome.table
    histories_sql = "FROM $purchase_histories"
    assert_same_rows(
        to_tuples(result, *result.columns[:5]),
        fetch_sql_rows(outcome.folder, histories_sql),
    )

    for _, _, x, t_x, age, r, alpha, a, b, p_alive in outcome.rows:
        odds = a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x) if x else 0
        assert p_alive == pytest.approx(1 / (1 + odds), abs=1e-8)

    rng = np.random.default_rng(0)
    for _, buyers in result.groupby("segment"):
        params = buyers[list(PARAMETER_NAMES)].drop_duplicates().to_numpy().reshape(4)
        best_ll = fitted_ll = mean_log_likelihood(buyers, *params)
        for step_size in np.geomspace(1, 0.01, 150 if len(buyers) > 20 else 0):
            candidate = params * np.exp(rng.normal(0, step_size, 4))
            if (candidate_ll := mean_log_likelihood(buyers, *candidate)) > best_ll:
                params, best_ll = candidate, candidate_ll
        assert best_ll - fitted_ll < 0.001


def test_known_parameters_are_recovered_and_daily_buyers_do_not_overflow(spark):
    def to_purchase_dates(day_offsets) -> list[date]:
        return sorted({AS_OF - timedelta(700 - int(offset)) for offset in day_offsets})

    def simulate_purchases() -> list[date]:
        purchase_rate = rng.gamma(1.5, 1 / 90)
        dropout_prob = rng.beta(1.2, 9)
        purchase_times = np.cumsum(
            rng.exponential(1 / purchase_rate, min(rng.geometric(dropout_prob), 700))
        )
        return to_purchase_dates([0, *purchase_times[purchase_times <= 700]])

    rng = np.random.default_rng(1)
    histories = [simulate_purchases() for _ in range(6000)] + [
        to_purchase_dates(range(350)),
        to_purchase_dates(range(701)),
    ]
    segments = ["simulated"] * 6000 + ["daily"] * 2
    buyers = pa.table(
        {"customer_id": range(6002), "segment": segments, "marks": histories}
    )
    fitted_df = estimate_alive_probabilities(spark.createDataFrame(buyers), AS_OF)
    result = to_pandas(fitted_df.orderBy("customer_id"))
    assert list(result.loc[0, list(PARAMETER_NAMES)]) == pytest.approx(
        [1.5, 90, 1.2, 9], rel=0.25
    )
    assert list(result["p_alive"][-2:]) == pytest.approx([0, 1], abs=0.01)
