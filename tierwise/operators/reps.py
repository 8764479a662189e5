"""Sales rep employment status and assignment of reps to customers.

Reps are identified by exact display name, so reps with the same name are treated as one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tierwise.operators.joins import SummaryTable, broadcast_if_small
from tierwise.rules import Rules

UNASSIGNED = "unassigned"


def active_reps(
    staff_contracts: DataFrame, employees: DataFrame, reps: DataFrame, rules: Rules
) -> DataFrame:
    """Return the distinct names of reps who have an open contract with an employing company."""
    open_contracts = staff_contracts.filter(
        (col("state") == "open")
        & col("company_id").isin(list(rules.employing_companies))
    )
    active_employees = employees.join(
        broadcast_if_small(open_contracts), "employee_id", "left_semi"
    )
    active_reps_df = reps.join(
        broadcast_if_small(active_employees), "rep_id", "left_semi"
    )
    return active_reps_df.select("rep_name").dropna().distinct()


def with_rep_name(
    df: DataFrame, reps: DataFrame, rep_id_col: str, output_col: str
) -> DataFrame:
    """Add the rep name for ``rep_id_col`` as ``output_col``; null if it is missing or empty."""
    name_lookup = reps.filter(col("rep_name") != "").select(
        col("rep_id").alias(rep_id_col), col("rep_name").alias(output_col)
    )
    return df.join(broadcast_if_small(name_lookup), rep_id_col, "left")


def with_own_rep(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``own_rep_id``, the rep on the customer's own contact row."""
    own_rep_lookup = contacts.selectExpr(
        "contact_id as customer_id", "rep_id as own_rep_id"
    )
    return customers.join(own_rep_lookup, "customer_id", "left")


def assign_reps(customers: DataFrame, reps: DataFrame) -> DataFrame:
    """Add ``rep_name`` and ``rep_source`` from ``own_rep_id``, falling back to ``last_rep_id``."""
    enriched_df = with_rep_name(customers, reps, "own_rep_id", "own_rep")
    enriched_df = with_rep_name(enriched_df, reps, "last_rep_id", "last_rep")
    rep_source = (
        when(col("own_rep").isNotNull(), "own")
        .when(col("last_rep").isNotNull(), "last_order")
        .otherwise("none")
    )
    rep_name = coalesce("own_rep", "last_rep", lit(UNASSIGNED))
    assigned_df = enriched_df.withColumns(
        {"rep_name": rep_name, "rep_source": rep_source}
    )
    return assigned_df.drop(
        "own_rep_id", "own_rep", "last_order_id", "last_rep_id", "last_rep"
    )


def flag_active_rep(customers: DataFrame, active_rep_names: SummaryTable) -> DataFrame:
    """Add ``is_active_rep``: whether the customer's ``rep_name`` is in ``active_rep_names``."""
    flagged_reps = active_rep_names.reshape(
        lambda df: df.withColumn("is_active_rep", lit(True))
    )
    return flagged_reps.attach_to(customers, ["rep_name"], "left").fillna(
        {"is_active_rep": False}
    )
