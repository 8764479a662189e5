"""Decode and validate raw order feed messages, and select the latest version of each order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tierwise.functions import records
from tierwise.functions.dates import parse_utc
from tierwise.operators.joins import join_dimension

# Fields parsed from a raw order record; all others are ignored.
RECORD_FIELDS = (
    "id",
    "date_order",
    "partner_id",
    "currency_id",
    "amount_untaxed",
    "user_id",
    "state",
    "company_id",
)
ORDER_FIELDS = (
    "ordered_at",
    "contact_id",
    "currency_id",
    "amount",
    "rep_id",
    "state",
    "company_id",
)
VERSION_COLUMNS = ("changed_at", "feed_id")


def decode_messages(feed: DataFrame) -> DataFrame:
    """Parse each batch or streaming message into a typed row, without failing on malformed records.

    ``reason`` names the first failed validation check, or is null. Only rejected records keep their
    ``payload``, so the large raw text of valid records is never shuffled or stored again.
    """
    record = col("record")
    amount = record["amount_untaxed"]
    # Exploding a single-element array blocks predicate pushdown, which would re-parse the payload.
    parsed = explode(array(records.parse_record(col("payload"), RECORD_FIELDS)))
    typed_df = feed.withColumn("record", parsed).withColumns(
        {
            "order_id": records.as_integer(record["id"]),
            "ordered_at": parse_utc(records.as_string(record["date_order"])),
            "contact_id": records.extract_reference_id(record["partner_id"]),
            "contact_name": records.extract_reference_name(record["partner_id"]),
            "currency_id": records.extract_reference_id(record["currency_id"]),
            "currency_name": records.extract_reference_name(record["currency_id"]),
            "amount": coalesce(
                records.as_number(amount), when(records.is_missing(amount), 0)
            ),
            "rep_id": records.extract_reference_id(record["user_id"]),
            "rep_name": records.extract_reference_name(record["user_id"]),
            "state": records.as_string(record["state"]),
            "company_id": records.extract_reference_id(record["company_id"]),
        }
    )
    reason = (
        when(record.isNull(), "not_json")
        .when(col("order_id").isNull(), "bad_id")
        .when(col("ordered_at").isNull(), "bad_date")
        .when(col("amount").isNull(), "bad_amount")
    )
    rejected_payload = when(reason.isNotNull(), col("payload"))
    return typed_df.withColumns({"reason": reason, "payload": rejected_payload}).drop(
        "record"
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return messages.filter("reason is null").drop("reason", "payload")


def filter_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with the reason and raw payload."""
    return messages.filter("reason is not null").select("feed_id", "reason", "payload")


def get_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's latest version by ``changed_at``, breaking ties by highest ``feed_id``.

    A version with nulls in both columns, such as one from the extract, sorts before any message.

    Args:
        extra_aggs: Additional aggregates to compute over all versions of the order.
    """
    latest = F.max(struct(*VERSION_COLUMNS, *ORDER_FIELDS)).alias("newest")
    return (
        versions.groupBy("order_id")
        .agg(latest, *extra_aggs)
        .select("*", "newest.*")
        .drop("newest")
    )


def upsert_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per ``order_id``, into ``orders``."""
    columns = ["order_id", *ORDER_FIELDS]
    unchanged = join_dimension(
        orders.select(*columns), updates.select("order_id"), ["order_id"], "left_anti"
    )
    return unchanged.unionByName(updates.select(*columns))


def summarize_referenced_entities(
    messages: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Return the message count, latest name and ``is_known`` for each entity in valid messages.

    Args:
        dimensions: Dimension tables keyed by entity type: 'contact', 'rep' or 'currency'.
    """
    references, known_id_dfs = [], []
    for entity, table in dimensions.items():
        key_cols = [lit(entity).alias("entity"), col(f"{entity}_id").alias("entity_id")]
        references.append(struct(*key_cols, col(f"{entity}_name").alias("name")))
        known_id_dfs.append(table.select(*key_cols, lit(True).alias("is_known")))

    named_version = when(col("name").isNotNull(), struct(*VERSION_COLUMNS))
    return (
        messages.select(
            *VERSION_COLUMNS,
            *[f"{e}_{suffix}" for e in dimensions for suffix in ("id", "name")],
        )
        .distinct()
        .select(*VERSION_COLUMNS, inline(array(*references)))
        .filter("entity_id is not null")
        .groupBy("entity", "entity_id")
        .agg(
            max_by("name", named_version).alias("entity_name"),
            count("*").alias("n_messages"),
        )
        .join(
            reduce(DataFrame.unionByName, known_id_dfs), ["entity", "entity_id"], "left"
        )
        .fillna({"is_known": False})
    )
