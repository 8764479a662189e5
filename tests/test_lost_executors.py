"""Fault-tolerance tests that simulate executor loss by removing shuffle output mid-job."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import assert_same_rows, rows_of, fetch_sql_rows
from tierwise.queries.catalogue import QUERIES

NUM_EXECUTOR_LOSSES = 3  # Spark aborts a stage after four consecutive failures.


@pytest.mark.parametrize(
    "name", ["portfolio_listing", "revenue_concentration", "order_upsert"]
)
def test_query_recovers_from_lost_shuffle_output(spark, awkward_dir, large_scale, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: rows_of(QUERIES[name](spark, awkward_dir)))
        for _ in range(NUM_EXECUTOR_LOSSES):
            wait([future], timeout=0.6)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), fetch_sql_rows(awkward_dir, f"FROM ${name}"))
