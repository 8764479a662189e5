"""Batch queries over the raw order feed."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.dates import is_on_or_before
from tierwise.operators import feed
from tierwise.plans import feed as jobs
from tierwise.plans.scoring import ScoringPlan
from tierwise.plans.scoring_run import publish_scores
from tierwise.queries.common import DEFAULT_CONFIG, Setup
from tierwise.sources import schemas

EARLY_FEED_DAYS = 17


def order_feed_ingest(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Decode the feed and write its valid messages as typed rows."""
    return jobs.ingest_feed(
        config.extracts(spark, sf_dir)["order_feed"], config.warehouse(spark)
    )


def order_feed_rejects(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and raw payload."""
    rejected = feed.filter_rejected_messages(
        feed.decode_messages(config.extracts(spark, sf_dir)["order_feed"])
    )
    return jobs.quarantine_messages(rejected.distinct(), config.warehouse(spark))


def order_upsert(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert the feed into the current orders as two out-of-order batches, replaying one."""
    extracts = config.extracts(spark, sf_dir)
    orders_table = jobs.CurrentOrdersTable(config.warehouse(spark))
    orders_table.start_from(extracts["sales_orders"])
    is_early = is_on_or_before("changed_at", config.as_of + timedelta(EARLY_FEED_DAYS))
    for batch_filter in (~is_early, is_early, is_early):
        orders_table.merge_feed(extracts["order_feed"].filter(batch_filter))
    orders_table.compact()
    return orders_table.read()


def rescore_after_feed(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Rescore a stored snapshot after applying the feed and return the changed customers."""
    extracts = config.extracts(spark, sf_dir)
    warehouse = config.warehouse(spark)
    dedup_rules = replace(config.rules, repeats_add_money=False)
    publish_scores(ScoringPlan(extracts, config.as_of, dedup_rules), warehouse)
    return jobs.rescore_after_feed(extracts, warehouse, config.as_of, config.rules)


def reference_names(
    spark: SparkSession, sf_dir: str, config: Setup = DEFAULT_CONFIG
) -> DataFrame:
    """Check the contacts, reps and currencies referenced by the feed against the lookup tables."""
    extracts = config.extracts(spark, sf_dir)
    messages = feed.filter_valid_messages(feed.decode_messages(extracts["order_feed"]))
    lookup_tables = {
        entity: extracts[table_name]
        for entity, table_name in schemas.ENTITY_TABLES.items()
    }
    return feed.summarize_referenced_entities(messages, lookup_tables)
