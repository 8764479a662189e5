"""RFM scoring, tier assignment, and tier ordering and ranking."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

TOP_TIER = "RFM"
INACTIVE = "inactive"

# All tiers in display order. The rank determines whether a tier change counts as up or down.
TIER_RANKS = {
    "RFM": 7,
    "RF": 6,
    "RM": 6,
    "FM": 6,
    "R": 4,
    "F": 3,
    "M": 3,
    "other": 2,
    "inactive": 1,
}
TIERS = tuple(TIER_RANKS)

# Inclusive upper percentile bounds for scores 1, 2, 3 and 4.
SCORE_BIN_EDGES = (0.2, 0.4, 0.6, 0.8)


def percentile_to_score(percentile: Column) -> Column:
    """Bin a percentile into a score from 1 to 5. A value on a bin edge gets the lower score."""
    return sum(((percentile > edge).cast("long") for edge in SCORE_BIN_EDGES), lit(1))


def assign_tier(
    is_active: Column, is_recent: Column, is_frequent: Column, is_high_spend: Column
) -> Column:
    """Return the RFM letters a customer qualifies for, 'other' if none, 'inactive' if no orders."""
    letters = concat_ws(
        "", when(is_recent, "R"), when(is_frequent, "F"), when(is_high_spend, "M")
    )
    return (
        when(~is_active, INACTIVE)
        .when(is_recent | is_frequent | is_high_spend, letters)
        .otherwise("other")
    )


def tier_position(tier_col: str) -> Column:
    """Return the tier's 1-based position in display order, or 0 for an unknown tier."""
    return array_position(lit(list(TIERS)), col(tier_col))


def tier_rank(tier_col: str) -> Column:
    """Return the tier's rank (higher is better), or 0 for an unknown or null tier."""
    ranks = map_from_arrays(lit(list(TIERS)), lit(list(TIER_RANKS.values())))
    return coalesce(try_element_at(ranks, col(tier_col)), lit(0)).cast("long")


def movement(previous_tier_col: str, current_tier_col: str) -> Column:
    """Classify a tier change by rank as 'up', 'down' or 'stable', or 'new' if no previous tier."""
    rank_change = tier_rank(current_tier_col) - tier_rank(previous_tier_col)
    return (
        when(col(previous_tier_col).isNull(), "new")
        .when(rank_change > 0, "up")
        .when(rank_change < 0, "down")
        .otherwise("stable")
    )
