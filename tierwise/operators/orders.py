"""Order filters and attribution of orders to customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    size,
    sort_array,
)

from tierwise.operators.joins import HotKeys, join_dimension
from tierwise.rules import Rules


def is_confirmed(rules: Rules) -> Column:
    """Return whether the order is in a confirmed state, or null if its state is null."""
    return col("state").isin(list(rules.confirmed_states))


def is_in_scope(rules: Rules) -> Column:
    """Return whether the order belongs to one of the selling companies."""
    return col("company_id").isin(list(rules.selling_companies))


def is_sale(rules: Rules) -> Column:
    """Return whether the order is confirmed, in scope and has a contact, regardless of its date."""
    return is_confirmed(rules) & is_in_scope(rules) & col("contact_id").isNotNull()


def find_hot_contacts(orders: DataFrame) -> HotKeys:
    """Find skewed ``contact_id`` keys that have too many order rows for one task."""
    return HotKeys(orders, "contact_id", identity="order_id")


def with_customer_id(
    df: DataFrame, contacts: DataFrame, hot_contacts: HotKeys | None = None
) -> DataFrame:
    """Add ``customer_id``: the contact's direct parent, falling back to the contact itself.

    Args:
        hot_contacts: Skewed join keys. Can be omitted when ``df`` has only a few rows per contact.
    """
    parents_df = contacts.select("contact_id", "parent_id")
    if hot_contacts is None:
        return _resolve_customer_id(df.join(parents_df, "contact_id", "left"))
    return _resolve_customer_id(hot_contacts.join(df, parents_df, "left"))


def deduplicate_and_attribute_orders(
    orders: DataFrame,
    contacts: DataFrame,
    hot_contacts: HotKeys,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like ``with_customer_id``, but deduplicate orders and record their number of ``copies``."""
    parents_df = contacts.select("contact_id", "parent_id")
    deduplicated_df = hot_contacts.join_distinct(
        orders, "order_id", parents_df, "left", num_partitions
    )
    return _resolve_customer_id(deduplicated_df)


def build_contact_lookup(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Map each ``contact_id`` that belongs to one of ``customers`` to that customer's columns.

    Joining the two dimensions first lets orders be joined to their segment in a single shuffle.
    """
    resolved_contacts = _resolve_customer_id(contacts.select("contact_id", "parent_id"))
    unmatched_df = customers.withColumn("contact_id", col("customer_id")).join(
        contacts, "contact_id", "left_anti"
    )
    matched_df = join_dimension(
        resolved_contacts, customers, ["customer_id"], "inner", identity="contact_id"
    )
    return matched_df.unionByName(unmatched_df)


def collect_order_periods(
    orders: DataFrame, contacts: DataFrame, period: Column
) -> DataFrame:
    """Collect each customer's distinct order days or months into the sorted array ``marks``.

    Array size is bounded by the number of calendar periods, and the arrays are partially
    aggregated before each shuffle, so a hot customer costs no more than one that orders daily.
    """
    periods_by_contact = orders.groupBy("contact_id").agg(
        collect_set(period).alias("marks")
    )
    return (
        with_customer_id(periods_by_contact, contacts)
        .select("customer_id", explode("marks").alias("mark"))
        .groupBy("customer_id")
        .agg(sort_array(collect_set("mark")).alias("marks"))
    )


def explode_with_next_period(customers: DataFrame) -> DataFrame:
    """Explode ``marks`` into one row per period (``mark``) with the next one (``next_mark``)."""
    periods = col("marks")
    period_pairs = arrays_zip(
        periods.alias("mark"), F.slice(periods, 2, size(periods)).alias("next_mark")
    )
    return customers.select("*", inline(period_pairs)).drop("marks")


def _resolve_customer_id(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_id", coalesce("parent_id", "contact_id")).drop(
        "parent_id"
    )
