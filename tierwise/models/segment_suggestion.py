"""Suggest a segment for each buyer based on ordering behaviour."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    datediff,
    get,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tierwise.functions.dates import truncate_to_date
from tierwise.operators.rates import find_currency_id
from tierwise.plans.scoring import ScoringPlan
from tierwise.session import run_concurrently
from tierwise.sources.scratch import materialize

NUM_FOLDS = 3


def suggest_segments(plan: ScoringPlan) -> DataFrame:
    """Return each buyer's ``segment`` (if it has a policy), suggested segment and confidence.

    Predictions are out-of-fold: buyers are split into folds by id, and each fold is scored by a
    model trained on the others. No suggestion depends on the buyer's own label, so a mismatch
    between the two is worth reviewing.
    """
    segment_names = sorted(
        plan.extracts["segment_policy"].agg(collect_set("segment")).first()[0]
    )
    segments = lit(segment_names).cast("array<string>")
    labelled = plan.roster.select(
        "customer_id",
        "segment",
        (array_position(segments, col("segment")) - 1).alias("label"),
    )
    buyers = materialize(
        _build_order_features(plan)
        .join(labelled, "customer_id", "left")
        .withColumn("fold", pmod(xxhash64("customer_id"), NUM_FOLDS))
    )

    fold_label_counts = [[0] * len(segment_names) for _ in range(NUM_FOLDS)]
    for fold, label, count in (
        buyers.groupBy("fold", "label").count().dropna().collect()
    ):
        fold_label_counts[fold][label] = count
    fold_jobs = [
        partial(_score_fold, buyers, fold, fold_label_counts)
        for fold in range(NUM_FOLDS)
    ]
    scored = reduce(
        DataFrame.unionByName, run_concurrently(buyers.sparkSession, *fold_jobs)
    )

    max_probability = array_max("chances")
    suggestion = get(
        segments, (array_position("chances", max_probability) - 1).cast("int")
    )
    return scored.select(
        "customer_id",
        "segment",
        suggestion.alias("suggested_segment"),
        max_probability.alias("confidence"),
    )


def _build_order_features(plan: ScoringPlan) -> DataFrame:
    """Build features over the common lookback period, independent of the buyer's segment."""
    age_days = datediff(lit(plan.as_of), truncate_to_date("ordered_at"))
    log_amount = log("amount")
    home_currency_id = find_currency_id(
        plan.extracts["currencies"], plan.rules.currency
    )

    def fraction_matching(column: str, value: int | None) -> Column:
        return avg(col(column).eqNullSafe(value).cast("double"))

    features = array(
        log(F.count("*")),
        log1p(F.min(age_days)),
        log((F.max(age_days) - F.min(age_days) + 60) / F.count("*")),
        zeroifnull(avg(log_amount)),
        zeroifnull(stddev_pop(log_amount)),
        fraction_matching("currency_id", home_currency_id),
        *[
            fraction_matching("company_id", company)
            for company in plan.rules.selling_companies[1:]
        ],
    )
    return (
        plan.convert(plan.distinct_orders())
        .groupBy("customer_id")
        .agg(features.alias("habits"))
    )


def _score_fold(
    buyers: DataFrame, fold: int, fold_label_counts: list[list[int]]
) -> DataFrame:
    """Return the buyers in a held-out fold, with per-segment probabilities in ``chances``."""
    buyers = buyers.withColumn("features", array_to_vector(col("habits")))
    holdout_df = buyers.filter(col("fold") == fold)
    total_counts = [sum(per_fold) for per_fold in zip(*fold_label_counts)]
    train_counts = [
        total - held_out
        for total, held_out in zip(total_counts, fold_label_counts[fold])
    ]

    if sum(map(bool, train_counts)) > 1:
        train_df = buyers.filter((col("fold") != fold) & col("label").isNotNull())
        model = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        holdout_df = model.transform(holdout_df)
        probabilities = vector_to_array(col("probability"))
    else:
        probabilities = _leave_one_out_priors(total_counts)
    return holdout_df.select("customer_id", "segment", probabilities.alias("chances"))


def _leave_one_out_priors(label_counts: list[int]) -> Column:
    """Return each label's frequency among all other labelled buyers, or null if there are none.

    Used as a fallback when the training set has fewer than two classes.
    """
    label = col("label")
    n_other_buyers = sum(label_counts) - label.isNotNull().cast("double")
    priors = [
        try_divide(count - label.eqNullSafe(index).cast("double"), n_other_buyers)
        for index, count in enumerate(label_counts)
    ]
    return array(*priors).cast("array<double>")
