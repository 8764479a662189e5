"""Streaming queries that replay a full extract in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.queries.common import DEFAULT_CONFIG, Setup
from tierwise.streaming import feed, orders
from tierwise.streaming.replay import replay_extract
from tierwise.streaming.rollover import DayRolloverStream


def stream_order_facts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Append streamed orders to the fact table exactly once and return the table."""
    return _replay_stream_job(spark, sf_dir, config, orders.OrderFactsStream)


def stream_customer_metrics(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return recency, frequency and spend of active customers, updated as orders arrive."""
    return _replay_stream_job(spark, sf_dir, config, orders.CustomerMetricsStream)


def stream_tier_refresh(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's scores and tier, republished after every micro-batch of orders."""
    return _replay_stream_job(spark, sf_dir, config, orders.TierRefreshStream)


def stream_day_rollover(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's metrics, scores and tier as of the stream's current date."""
    extracts = config.extracts(spark, sf_dir)
    return replay_extract(
        DayRolloverStream(extracts, config.warehouse(spark), config.rules), extracts
    )


def stream_daily_volume(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return running orders, buyers and volume per segment and order date, including late data."""
    return _replay_stream_job(spark, sf_dir, config, orders.DailyVolumeStream)


def stream_lapse_alerts(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return inactivity gaps over the segment's recency limit, and when each customer returned."""
    return _replay_stream_job(spark, sf_dir, config, orders.LapseAlertStream)


def stream_feed_upsert(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert a stream of raw messages and return the latest version of each order."""
    return replay_extract(
        feed.FeedUpsertStream(config.warehouse(spark)), config.extracts(spark, sf_dir)
    )


def stream_amended_metrics(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Return customer metrics, updated as change events amend the underlying orders."""
    return _replay_stream_job(spark, sf_dir, config, feed.AmendedMetricsStream)


def _replay_stream_job(
    spark: SparkSession, folder: str, config: Setup, job_cls: type
) -> DataFrame:
    plan = config.plan(spark, folder)
    return replay_extract(job_cls(plan, config.warehouse(spark)), plan.extracts)
