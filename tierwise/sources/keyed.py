"""Tables that support read-modify-write updates with exactly-once semantics across crashes."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tierwise.sources.folders import iter_file_sizes
from tierwise.sources.tables import PartitionedTable, Table

COMPACT_AT_SHARE = 0.25
MAX_PUSHDOWN_KEYS = 20_000
MAX_KEY_RANGES = 32
_STAGED_FILE = "_staged_merge"
_PUBLISHED_FILE = "_published_merge"


class StagedMergeTable(PartitionedTable):
    """A table whose new partitions are computed from the ones they replace.

    Such a write is not idempotent, so it cannot simply be retried after a crash. New rows are
    first written to a staging table, followed by a commit marker, and the next writer completes
    any interrupted write from the staged data. Concurrent writers are not supported.
    """

    def rewrite(
        self, df: DataFrame, partitions: Iterable, sequence: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Call ``recover`` before deriving it from the table.

        Args:
            sequence: An increasing number that identifies this write, such as a streaming batch ID.
        """
        self._staging().replace(df)
        marker = {
            "id": uuid.uuid4().hex,
            "sequence": sequence,
            "partitions": [*map(str, partitions)],
        }
        self.folder.write(_STAGED_FILE, json.dumps(marker).encode())
        self.recover()

    def recover(self) -> int | None:
        """Publish any pending staged write and return the last write's sequence number."""
        staged = self._note(_STAGED_FILE)
        published = self._note(_PUBLISHED_FILE)
        if staged and staged != published:
            self.replace_partitions(
                self._gathered(self._staging().read()), staged["partitions"]
            )
            self.folder.write(_PUBLISHED_FILE, json.dumps(staged).encode())
        return (staged or published).get("sequence")

    def replace(self, df: DataFrame) -> None:
        self.recover()
        super().replace(self._gathered(df))

    def _staging(self) -> Table:
        return Table(self.spark, f"{self.path}_staging", self.schema)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Large partitions still span several tasks."""
        return df.withColumn("target", self.partition_value).hint("rebalance", "target")

    def _note(self, name: str) -> dict:
        """Read a commit marker, returning an empty dict if it is missing or truncated by a crash."""
        try:
            return json.loads(self.folder.read(name))
        except ValueError:
            return {}


class MergeOnReadTable:
    """A merge-on-read table in which a merge writes only the changed keys.

    The base directory holds the rows as of the last compaction, sorted by key. Newer rows are
    stored as delta layers in ``PATH_changes``, which ``read`` merges with the base. Each new layer
    is merged with existing layers that are not much larger, so the layer count stays logarithmic.
    Once the deltas reach ``COMPACT_AT_SHARE`` of the base size, they are compacted into the base.

    Args:
        key: Non-null key columns. The first must be numeric or a date. Keys need not be unique.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self.conform = Table(spark, path, schema).conform
        self._base = _SortedRuns(spark, path, schema, self.key)
        self._changes = _SortedRuns(
            spark, f"{path}_changes", f"{schema}, is_live boolean", self.key
        )
        self.folder = self._base.folder

    def read(self) -> DataFrame:
        """Return the current rows, merging the delta layers with the base."""
        return self._current(lit(True))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up current rows by the materialized ``keys_df``. Small key sets skip most data."""
        self._last_batch()
        candidates_df = self._current(build_key_range_filter(keys_df, self.key[0]))
        return candidates_df.join(keys_df.select(*self.key), self.key, "left_semi")

    def has_merged(self, batch_id: int | None) -> bool:
        """Return whether this streaming batch has already been committed."""
        last_batch_id = self._last_batch()
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the rows of each key in ``changes_df`` with ``merge_fn(existing, changes_df)``.

        Args:
            changes_df: Materialized DataFrame with the key columns and few rows per key.
            batch_id: Streaming batch ID. A batch that was already merged is skipped.
        """
        if not (self.has_merged(batch_id) or changes_df.isEmpty()):
            self._write(
                changes_df, merge_fn(self.rows_of(changes_df), changes_df), batch_id
            )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the materialized ``df`` by key, without reading the rows it replaces."""
        if not (self.has_merged(batch_id) or df.isEmpty()):
            self._write(df, df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        if not self.has_merged(batch_id):
            self._changes.clear(self._last_batch())
            self._base.write(df, 0, batch_id)

    def compact(self) -> None:
        """Compact the delta layers into the base directory, so any Parquet reader can use it."""
        last_batch_id = self._last_batch()
        if self._changes.sizes():
            self._base.write(self.read(), 0, last_batch_id)
            self._changes.clear(last_batch_id)

    def _write(
        self, changes_df: DataFrame, df: DataFrame, batch_id: int | None
    ) -> None:
        keys_df = changes_df.select(*self.key)
        df = self.conform(df)
        delta_size = sum(iter_file_sizes(changes_df))
        layer_sizes = self._changes.sizes()
        needs_compaction = (delta_size + sum(layer_sizes)) / COMPACT_AT_SHARE > sum(
            self._base.sizes()
        )
        if needs_compaction and not layer_sizes:
            unchanged_df = self.read().join(keys_df, self.key, "left_anti")
            self._base.write(unchanged_df.unionByName(df), 0, batch_id)
            return

        # A key with no remaining rows gets a tombstone (null is_live) that masks its older rows.
        next_layer = len(layer_sizes)
        delta_df = keys_df.distinct().join(
            df.withColumn("is_live", lit(True)), self.key, "left"
        )
        while layer_sizes and layer_sizes[-1] < 2 * delta_size:
            delta_size += layer_sizes.pop()
        if len(layer_sizes) < next_layer:
            prior_deltas_df = self._changes.read_partitions(
                range(len(layer_sizes), next_layer)
            )
            delta_df = self._newest(
                prior_deltas_df.unionByName(
                    delta_df.withColumn("layer", lit(next_layer))
                )
            )
        self._changes.write(delta_df, len(layer_sizes), batch_id)
        if needs_compaction:
            self.compact()

    def _current(self, predicate: Column) -> DataFrame:
        df = self._base.read().filter(predicate)
        if self._changes.partitions():
            changes_df = self._changes.read().filter(predicate)
            live_df = self._newest(changes_df).filter("is_live").drop("is_live")
            df = df.join(changes_df, self.key, "left_anti").unionByName(live_df)
        return self.conform(df)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_layer = F.max("layer").over(Window.partitionBy(*self.key))
        return (
            changes_df.withColumn("top", latest_layer).filter("layer = top").drop("top")
        )

    def _last_batch(self) -> int | None:
        """Recover any interrupted write and return the last committed batch ID."""
        batch_ids = (table.recover() for table in (self._base, self._changes))
        return max(
            (batch_id for batch_id in batch_ids if batch_id is not None), default=None
        )


class _SortedRuns(StagedMergeTable):
    """A table with one partition per layer, each sorted by key and split into files by size."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        super().__init__(spark, path, f"{schema}, layer int", "layer")
        self.key = key
        self.create()

    def sizes(self) -> list[int]:
        """Return the size in bytes of each layer, oldest first."""
        return [
            self.folder.size(f"layer={layer}")
            for layer in range(len(self.partitions()))
        ]

    def write(self, df: DataFrame, layer: int, batch_id: int | None) -> None:
        """Overwrite ``layer`` with ``df`` and clear all newer layers."""
        replaced_layers = range(layer, len(self.partitions()))
        self.rewrite(df.withColumn("layer", lit(layer)), replaced_layers, batch_id)

    def clear(self, batch_id: int | None) -> None:
        if self.partitions():
            self.write(self.read().limit(0), 0, batch_id)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.orderBy("layer", *self.key)


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a range predicate covering all values of ``column``, so sorted scans can skip pages."""
    key_values = (
        keys_df.select(column).dropna().limit(MAX_PUSHDOWN_KEYS + 1).toArrow()[0]
    )
    if len(key_values) > MAX_PUSHDOWN_KEYS or not len(key_values):
        return lit(len(key_values) > 0)
    sorted_keys = sorted(key_values.unique().to_pylist())
    largest_gaps = sorted(
        nlargest(MAX_KEY_RANGES - 1, pairwise(sorted_keys), lambda gap: gap[1] - gap[0])
    )
    bounds = [
        sorted_keys[0],
        *(bound for gap in largest_gaps for bound in gap),
        sorted_keys[-1],
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return expr(
        " or ".join(f"`{column}` between '{low}' and '{high}'" for low, high in ranges)
    )
