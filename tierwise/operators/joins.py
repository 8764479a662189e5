"""Skew-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierwise.functions.names import unique_column_name
from tierwise.sources.folders import is_within_size_limit
from tierwise.sources.scratch import materialize

HOT_KEY_ROWS = 40_000
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE = 0.01
SALTS_PER_TASK = 16
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_FILE_BYTES = 4 << 20


class HotKeys:
    """Detect and handle skewed join keys that have too many rows for a single task.

    Hot keys are detected by sampling, which affects only the join strategy, never the result. The
    ``MAX_HOT_KEYS`` largest are tracked, or one per shuffle partition if that is more, so no other
    key exceeds the average partition size. Every row is joined exactly once, in one of two ways:

    * If the ``identity`` column distinguishes the rows of a hot key, they are salted by it and the
      key's dimension row is replicated per salt. Both sides are read once.
    * Otherwise, such as when one row is heavily duplicated (``has_flood``), hot rows use a
      broadcast join with their dimension rows, while all other rows use a regular join.
    """

    def __init__(self, df: DataFrame, *keys: str, identity: str | None = None):
        self.keys, self.identity = list(keys), identity
        dtypes = dict(df.dtypes)
        typed_keys = ", ".join(f"cast(`{key}` as {dtypes[key]})" for key in keys)
        self._fingerprint = f"xxhash64({typed_keys})"
        self._tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        sample = df.sample(HOT_KEY_SAMPLE, seed=0)
        counts = sample.groupBy(
            expr(self._fingerprint).alias("key"), *filter(None, [identity])
        )
        counts = counts.agg(count("*").alias("size"), count("*").alias("alike"))
        if identity:
            counts = counts.groupBy("key").agg(F.sum("size"), F.max("alike"))
        hot_threshold = HOT_KEY_ROWS * HOT_KEY_SAMPLE
        hot_keys = (
            counts.toDF("key", "size", "alike")
            .filter(col("size") >= hot_threshold)
            .orderBy(desc("size"))
            .take(max(MAX_HOT_KEYS, self._tasks))
        )
        self._sizes = {row.key: row.size for row in hot_keys}
        self.has_flood = any(row.alike >= hot_threshold for row in hot_keys)
        hot_key_hashes = ", ".join(map(str, self._sizes))
        self.is_hot = (
            expr(f"{self._fingerprint} in ({hot_key_hashes})") if hot_keys else None
        )

    def join(self, df: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to a dimension that has at most one row per key."""
        return self._join(
            df,
            dimension,
            how,
            lambda subset_df, _keys: subset_df,
            lambda hot_df: hot_df,
        )

    def join_distinct(
        self,
        df: DataFrame,
        identity: str,
        dimension: DataFrame,
        how: str,
        tasks: int | None = None,
    ) -> DataFrame:
        """Like ``join``, but deduplicate by ``identity`` and store the row count in ``copies``.

        Each row is shuffled once. Duplicates share a key and salt, so deduplication reuses the
        join's partitioning. Heavily duplicated rows are partially aggregated before their shuffle.

        Args:
            tasks: The number of join partitions, or None to let Spark choose.
        """

        def deduplicate(subset_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            group_cols = [*keys, identity]
            value_aggs = [
                F.max(name).alias(name)
                for name in subset_df.columns
                if name not in group_cols
            ]
            return subset_df.groupBy(*group_cols).agg(
                count("*").alias("copies"), *value_aggs
            )

        def repartition_and_deduplicate(
            subset_df: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            repartitioned = (
                subset_df.repartition(tasks, *keys)
                if tasks
                else subset_df.repartition(*keys)
            )
            return deduplicate(repartitioned, keys)

        return self._join(
            df,
            dimension,
            how,
            repartition_and_deduplicate,
            lambda hot_df: deduplicate(hot_df, self.keys),
        )

    def restore_copies(self, deduplicated_df: DataFrame) -> DataFrame:
        """Restore duplicates by repeating each row of a ``join_distinct`` result ``copies`` times."""
        if self.has_flood:
            # Split large duplicate counts into chunks so that no single task writes them all.
            remaining_copies = explode(sequence("copies", lit(1), lit(-HOT_KEY_ROWS)))
            chunks = deduplicated_df.withColumn("copies", remaining_copies).repartition(
                self._tasks
            )
            deduplicated_df = chunks.withColumn(
                "copies", least("copies", lit(HOT_KEY_ROWS))
            )
        copy_index = explode(sequence(lit(1), "copies"))
        return deduplicated_df.withColumn("copies", copy_index).drop("copies")

    def _join(
        self,
        df: DataFrame,
        dimension: DataFrame,
        how: str,
        before_shuffle_join: Callable[[DataFrame, Sequence[str]], DataFrame],
        before_broadcast_join: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self.is_hot is None:
            return before_shuffle_join(df, self.keys).join(dimension, self.keys, how)
        if self.has_flood:
            cold_df = before_shuffle_join(df.filter(~self.is_hot), self.keys)
            hot_dimension = broadcast(dimension.filter(self.is_hot))
            hot_df = before_broadcast_join(df.filter(self.is_hot)).join(
                hot_dimension, self.keys, how
            )
            return hot_df.unionByName(cold_df.join(dimension, self.keys, how))

        rows_per_salt = sum(self._sizes.values()) / (SALTS_PER_TASK * self._tasks)
        salt_map_entries = ", ".join(
            f"{key}L, {ceil(n / rows_per_salt)}L" for key, n in self._sizes.items()
        )
        n_salts = when(
            self.is_hot, expr(f"map({salt_map_entries})[{self._fingerprint}]")
        ).otherwise(1)
        join_keys = [*self.keys, "salt"]
        salted_df = df.withColumn("salt", pmod(xxhash64(self.identity), n_salts))
        salted_dimension = dimension.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            before_shuffle_join(salted_df, join_keys)
            .join(salted_dimension, join_keys, how)
            .drop("salt")
        )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    identity: str | None = None,
) -> DataFrame:
    """Perform a skew-safe join to a dimension of any size that has at most one row per key.

    ``df`` is evaluated more than once, so it should be a scan rather than an expensive plan.
    """
    return HotKeys(df, *keys, identity=identity).join(df, dimension, how)


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension's files are small; otherwise let the planner decide."""
    is_small = is_within_size_limit(dimension, MAX_BROADCAST_FILE_BYTES)
    return broadcast(dimension) if is_small else dimension


@dataclass(frozen=True)
class SummaryTable:
    """A computed table that is usually small, such as the cut points of each segment.

    It is broadcast if it fits within ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES``.
    Otherwise it is materialized and joined with a shuffle join that handles hot keys separately.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> SummaryTable:
        """Evaluate ``df`` and check whether it is small enough to broadcast."""
        head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if not _fits_broadcast(head):
            return cls(materialize(df), is_small=False)
        return cls(df.sparkSession.createDataFrame(head, df.schema), is_small=True)

    @classmethod
    def of_local(cls, spark: SparkSession, table: pa.Table) -> SummaryTable:
        """Create a summary from an Arrow table computed outside Spark."""
        return cls(spark.createDataFrame(table), _fits_broadcast(table))

    def reshape(self, transform: Callable[[DataFrame], DataFrame]) -> SummaryTable:
        """Apply a transformation that does not increase the row count.

        A small summary is transformed without a shuffle. A large one has its size checked again,
        since the result may be small enough to broadcast.
        """
        if self.is_small:
            return SummaryTable(transform(self.rows.coalesce(1)), is_small=True)
        return SummaryTable.of(transform(self.rows))

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to use in a regular join, with a broadcast hint if it is small."""
        return broadcast(self.rows) if self.is_small else self.rows

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the summary to ``df`` with null-safe key equality, matching ``groupBy`` semantics."""
        if not self.is_small:
            key = unique_column_name("summary_key", df, self.rows)
            keyed_summary = self.rows.withColumn(key, struct(*keys)).drop(*keys)
            return join_dimension(
                df.withColumn(key, struct(*keys)), keyed_summary, [key], how
            ).drop(key)
        key_aliases = {key: unique_column_name(f"summary_{key}", df) for key in keys}
        join_condition = " and ".join(
            f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
        )
        joined = df.join(
            self.join_side.withColumnsRenamed(key_aliases), expr(join_condition), how
        )
        return joined.drop(*key_aliases.values())


def _fits_broadcast(table: pa.Table) -> bool:
    return table.num_rows <= MAX_BROADCAST_ROWS and table.nbytes <= MAX_BROADCAST_BYTES
