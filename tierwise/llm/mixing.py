"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Each node
splits its budget among its children by weight. If a child has too few tokens, the shortfall is
redistributed to its siblings, and to other branches only when all siblings are exhausted. Each
leaf then samples its documents in seeded epochs until its budget is met.

A leaf's sampling cutoff is a single number, so documents are selected within their existing
partitions: the text is never shuffled, and a heavily skewed source is never sorted in one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tierwise.functions.names import unique_column_name
from tierwise.llm.columns import WORD_PATTERN, text_or_empty
from tierwise.llm.corpus import key_columns
from tierwise.operators.joins import SummaryTable
from tierwise.operators.ranking import with_row_number
from tierwise.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class Mixture:
    """Target composition of the corpus. Weights are relative to those of sibling nodes.

    Attributes:
        domains: Mapping from source to domain. Unlisted or null sources map to ``other``.
        domain_weights, language_weights, source_weights: Weights by name; 0 excludes a node.
        default_weight: Weight of an unlisted or null node.
        tokens: Total token budget. Defaults to ``share`` times the corpus token count.
        max_epochs: Maximum number of times a document can be sampled.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        explicit_weights = [
            weight for level in self.weights for weight in level.values()
        ]
        values = [*explicit_weights, self.default_weight, self.tokens or 0, self.share]
        if self.max_epochs < 1 or not all(
            isfinite(value) and value >= 0 for value in values
        ):
            raise ValueError(
                "weights and budgets must be at least 0, and epochs at least 1"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weights for each level, in ``LEVELS`` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def mix_sources(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``n_tokens`` and ``epoch``.

    Epochs are numbered from 0. Each leaf takes the shortest prefix of its epochs that meets its
    budget, so it overshoots by less than one document. A null language or source forms its own
    node. Documents with no tokens are never sampled. Duplicate rows each count toward the budget
    and are kept or dropped together. The sample depends on the seed, ids and texts, not on row
    order or partitioning.

    Args:
        tokens: Token count of each document. Defaults to the word count. Null is treated as 0.
    """
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    tokens = greatest(tokens.cast("long"), lit(0))
    source = col("source").cast("string")
    leaf = struct(
        _lookup_by_name(mixture.domains, source, OTHER_DOMAIN).alias("domain"),
        col("lang").cast("string").alias("lang"),
        source.alias("source"),
    )
    doc_hash = xxhash64(lit(mixture.seed), *key_columns())
    token_counts_df = docs.select(
        leaf.alias("leaf"), doc_hash.alias("ticket"), tokens.alias("n_tokens")
    )
    cutoffs_df = _compute_sampling_cutoffs(materialize(token_counts_df), mixture)

    join_key = unique_column_name("leaf", docs)
    temp_col = unique_column_name("stop", docs)
    cutoff_lookup = SummaryTable.of(
        cutoffs_df.select(col("leaf").alias(join_key), col("stop").alias(temp_col))
    )
    full_epochs = col(temp_col)["whole_epochs"]
    cutoff_hash = col(temp_col)["last_draw"]
    num_epochs = full_epochs + when(
        xxhash64(doc_hash, full_epochs) <= cutoff_hash, 1
    ).otherwise(0)
    is_sampled = (col(temp_col) > 0) & (col("n_tokens") > 0)
    epochs = when(is_sampled, sequence(lit(0), col(temp_col) - 1))
    return (
        cutoff_lookup.attach_to(docs.withColumn(join_key, leaf), [join_key])
        .withColumns(
            {
                "domain": col(join_key)["domain"],
                "n_tokens": tokens,
                temp_col: num_epochs,
            }
        )
        .withColumn("epoch", explode(epochs))
        .drop(join_key, temp_col)
    )


def allocate_budgets(supply_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``budget`` to each leaf, given as a row of ``LEVELS`` columns and ``supply``."""
    weights = [
        _lookup_by_name(level_weights, col(level), mixture.default_weight).cast(
            "double"
        )
        for level, level_weights in zip(LEVELS, mixture.weights)
    ]
    is_included = least(*weights) > 0
    capacity = when(is_included, col("supply") * mixture.max_epochs).otherwise(0)
    leaves_df = materialize(
        supply_df.withColumns({"root": lit(0), "capacity": capacity})
    )

    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves_df.agg(F.sum("supply")).first()[0] or 0)
        )
    nodes_df = (
        leaves_df.select("root")
        .distinct()
        .withColumn("budget", lit(total_budget).cast("long"))
    )
    parent_cols = ["root"]
    for level, weight in zip(LEVELS, weights):
        parents_df = nodes_df.select(struct(*parent_cols).alias("parent"), "budget")
        children_df = leaves_df.groupBy(*parent_cols, level).agg(
            *(F.sum(col_name).alias(col_name) for col_name in ("supply", "capacity"))
        )
        weighted_df = children_df.withColumns(
            {"parent": struct(*parent_cols), "weight": weight}
        )
        nodes_df = _allocate_level_budgets(
            weighted_df.join(parents_df, "parent"), level
        )
        parent_cols.append(level)
    return nodes_df.select(*LEVELS, "supply", "budget")


def _allocate_level_budgets(children_df: DataFrame, level: str) -> DataFrame:
    """Replace the parent's ``budget`` with each child's weighted share, capped at its capacity.

    This is water-filling: children are exhausted in ascending order of capacity per unit weight.
    Assuming that all earlier children are exhausted gives a candidate rate (tokens per unit
    weight) for the rest, and the highest candidate rate is the one that uses the full budget.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(try_divide("capacity", "weight"), level)
    capacity = col("capacity")
    weight = col("weight")
    remaining_budget = col("budget") - F.sum(capacity).over(asc_window) + capacity
    desc_window = parent_window.orderBy(
        try_divide("capacity", "weight").desc(), desc(level)
    )
    rate = try_divide(remaining_budget, F.sum(weight).over(desc_window))
    share = least(
        capacity, coalesce(F.max("rate").over(parent_window), lit(0)) * weight
    )
    # Round the running total so that the integer budgets sum to the parent's budget.
    cumulative_share = F.round(F.sum("share").over(asc_window)).cast("long")
    rounded_share = col("reached") - lag("reached", default=0).over(asc_window)
    return (
        children_df.withColumn("rate", rate)
        .withColumn("share", share)
        .withColumn("reached", cumulative_share)
        .withColumn("budget", least(rounded_share, capacity))
    )


def _compute_sampling_cutoffs(
    token_counts_df: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return each leaf's number of full epochs and the hash cutoff for its final partial epoch."""
    supply_df = (
        token_counts_df.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("supply"))
        .select("leaf.*", "supply")
    )
    epoch_plans = SummaryTable.of(
        allocate_budgets(supply_df, mixture)
        .filter("budget > 0")
        .select(
            struct(*LEVELS).alias("leaf"),
            expr("int(budget div supply)").alias("whole_epochs"),
            expr("budget % supply").alias("remainder"),
        )
    )
    tokens_by_hash_df = (
        epoch_plans.attach_to(token_counts_df, ["leaf"])
        .filter("remainder > 0")
        .groupBy("leaf", "remainder", xxhash64("ticket", "whole_epochs").alias("draw"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cutoff_hashes_df = (
        with_row_number(tokens_by_hash_df, ["leaf"], [col("draw")], weight="n_tokens")
        .filter("running_total >= remainder and running_total - n_tokens < remainder")
        .select("leaf", col("draw").alias("last_draw"))
    )
    cutoff = struct("whole_epochs", "last_draw").alias("stop")
    return epoch_plans.rows.join(cutoff_hashes_df, "leaf", "left").select(
        "leaf", cutoff
    )


def _lookup_by_name(mapping: Mapping, name: Column, default) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(lookup_map, name), lit(default))
