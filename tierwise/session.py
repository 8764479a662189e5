"""SparkSession helpers. The library accepts any classic session and preserves its configuration."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 16

# Jobs build many small plans, so enlarge the codegen cache and disable call-site capture.
_DEFAULT_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_DEFAULT_SPARK_CONF | (conf or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def with_shuffle_tasks(df: DataFrame, num_partitions: int) -> Iterator[DataFrame]:
    """Yield ``df`` with every shuffle in its plan set to ``num_partitions`` partitions.

    ``repartition`` cannot size an aggregation's shuffle without losing the partial aggregation
    that limits skew from hot keys. Only a session config can, so the plan runs in a cloned
    session, where it affects no other job.
    """
    spark = df.sparkSession
    conf = spark.conf.getAll | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    cloned_session = spark.newSession()
    for key, value in conf.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    view_name = f"tierwise_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Small jobs leave most of a cluster idle, so there is no reason to run them sequentially.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
