"""Behavioural clustering: a data-driven counterpart to the eight tiers of active customers."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lag,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tierwise.plans.scoring import ScoringPlan
from tierwise.rules import DEFAULT_RULES, Rules
from tierwise.sources.extracts import Extracts
from tierwise.sources.tables import Table
from tierwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("r_z", "f_z", "m_z")
CENTROID_COLUMNS = ("centre_r", "centre_f", "centre_m")
SCALING_SCHEMA = "axis string, mean double, deviation double"
CENTROIDS_SCHEMA = "cluster_id bigint, centre array<double>"


class ClusterModel:
    """K-means on standardised, log-transformed RFM metrics, persisted as two small tables."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        model_dir = warehouse.path("models/customer_clusters")
        self.scaling = Table(self._spark, f"{model_dir}/scaling", SCALING_SCHEMA)
        self.centres = Table(self._spark, f"{model_dir}/centres", CENTROIDS_SCHEMA)

    def train(
        self, customers: DataFrame, n_clusters: int = 8, max_iterations: int = 200
    ) -> None:
        """Fit and save the scaling parameters and centroids from materialized active customers.

        If k-means has not converged after ``max_iterations``, log a warning and keep the current
        centroids.
        """
        scaling = (
            customers.unpivot(
                [],
                [expr.alias(name) for name, expr in _log_features().items()],
                "axis",
                "log",
            )
            .groupBy("axis")
            .agg(
                avg("log").alias("mean"),
                when(F.min("log") < F.max("log"), stddev_pop("log")).alias("deviation"),
            )
        )
        self.scaling.replace(scaling)

        centroids = [[0.0] * len(FEATURE_COLUMNS)]
        if not customers.isEmpty():
            feature_vector = array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
            features_df = self._standardise(customers).select(feature_vector)
            # The block solver fails when there are fewer distinct points than clusters.
            kmeans = KMeans(
                k=n_clusters, seed=1, maxIter=max_iterations, tol=0.01, solver="row"
            )
            model = kmeans.fit(features_df)
            if model.summary.numIter >= max_iterations:
                log.warning(
                    "the clusters did not converge in %d iterations", max_iterations
                )
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroid_table = pa.table(
            {"cluster_id": range(len(centroids)), "centre": sorted(centroids)}
        )
        self.centres.replace(self._spark.createDataFrame(centroid_table).coalesce(1))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Standardise active customers from any date and assign the nearest saved centroid."""

        def squared_distance(centroid: list[float]) -> Column:
            return sum(
                (col(name) - value) ** 2
                for name, value in zip(FEATURE_COLUMNS, centroid)
            )

        centroids = sorted(self.centres.read().collect())
        distances = array(*[squared_distance(row.centre) for row in centroids])
        nearest = array_position(distances, array_min(distances)) - 1
        coordinates = zip(CENTROID_COLUMNS, zip(*[row.centre for row in centroids]))
        centroid_cols = {
            name: lit([*values])[col("cluster_id").cast("int")]
            for name, values in coordinates
        }
        return (
            self._standardise(customers)
            .withColumn("cluster_id", nearest)
            .withColumns(centroid_cols)
        )

    def _standardise(self, customers: DataFrame) -> DataFrame:
        """Add z-score columns. A feature with zero variance in training is set to 0."""
        log_features = _log_features()
        scaled = dict.fromkeys(FEATURE_COLUMNS, lit(0.0))
        for name, mean, stddev in self.scaling.read().filter("deviation > 0").collect():
            scaled[name] = (log_features[name] - mean) / stddev
        return customers.withColumns(scaled)


def compute_cluster_transitions(
    extracts: Extracts,
    warehouse: Warehouse,
    since: date,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign the active customers on two dates to the saved clusters, without retraining.

    In rows for the later date, ``cluster_prev`` is the customer's cluster on the earlier date.
    """
    active = ScoringPlan(extracts, [since, as_of], rules).metrics.filter("active")
    prev_cluster = lag("cluster_id").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    return (
        ClusterModel(warehouse)
        .assign(active)
        .select(
            col("snapshot_date").alias("as_of"),
            "customer_id",
            *FEATURE_COLUMNS,
            "cluster_id",
            *CENTROID_COLUMNS,
            prev_cluster.alias("cluster_prev"),
        )
    )


def _log_features() -> dict[str, Column]:
    """Return the log-transformed RFM metrics.

    Recency starts at -1 and spend can be negative, so both are adjusted to at least 1 first.
    """
    return {
        "r_z": F.log(col("recency_days") + 2),
        "f_z": F.log("frequency"),
        "m_z": log1p(greatest("monetary", lit(0.0))),
    }
