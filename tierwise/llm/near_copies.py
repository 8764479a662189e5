"""Near-duplicate detection with SimHash, using tiled exact comparison.

Distinct fingerprints are packed into tiles of equal popcount (``ones``). Pairs of tiles are
compared exhaustively by Hamming distance (XOR and popcount), unless their popcounts differ by more
than the radius, which rules out any match between them.

This alone would be quadratic in the corpus size, so fingerprints are first partitioned by band.
Given ``radius + k`` disjoint bit blocks, two fingerprints within the radius agree on at least ``k``
of them (Manku et al., 2007). Each combination of ``k`` blocks is a band (``field``), and only
fingerprints with the same band key (``lane``) are compared. Bands widen as the corpus grows, which
keeps the rows per band key stable without missing any match. Skewed (band, band key, popcount)
buckets are salted into several tiles that go to different tasks, and each task returns spanning
star graphs instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tierwise.llm.batches import as_bytes, map_texts
from tierwise.llm.columns import text_or_empty
from tierwise.llm.components import (
    EDGE_SCHEMA,
    Edges,
    contract_edge_batches,
    connected_components,
    contract_to_stars,
)
from tierwise.llm.corpus import (
    keep_representatives,
    key_columns,
    materialize_with_cleanup,
)
from tierwise.operators.joins import SummaryTable, join_dimension
from tierwise.sources.scratch import materialize

_HASH_SEED = 42
_PAIRS_PER_BATCH = 1 << 16
_BUCKET_COLUMNS = ["field", "lane", "ones"]


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between two matching fingerprints.
        lane_rows: Target number of fingerprints per band key. Does not affect the result.
        tile_rows: Number of fingerprints above which a tile is split. Does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    lane_rows: int = 32_768
    tile_rows: int = 8_192

    def __post_init__(self):
        if (
            min(self.shingle_words, self.lane_rows, self.tile_rows) < 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError("sizes must be positive, and the radius from 0 to 63")


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased,
    words are split on ASCII whitespace, and each shingle is joined with spaces and hashed with
    XXH64. A text shorter than ``shingle_words`` is a single shingle, and one with no words gives 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Null and empty texts have
    fingerprint 0 and match like any other text. A row with a null id gets a fingerprint, but
    matches nothing and has a null component. Duplicate rows are preserved.
    """
    return _cluster_documents(docs, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one unmodified row per component (the minimum id), plus all rows with a null id."""
    return keep_representatives(docs, _cluster_documents(docs, config), "component_id")


def assign_component_ids(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint``."""

    def find_duplicate_components() -> DataFrame:
        distinct_df = materialize(
            fingerprints_df.filter(col("doc_id").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), count("*").alias("rows"))
        )
        parents_df = connected_components(
            _build_similarity_edges(distinct_df.drop("rows"), config)
        )
        return (
            distinct_df.join(parents_df, "node", "left")
            .filter("rows > 1 or parent is not null")
            .select("fingerprint", coalesce("parent", "node").alias("component_id"))
        )

    components_df = materialize_with_cleanup(
        fingerprints_df.sparkSession, find_duplicate_components
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return join_dimension(
        fingerprints_df, components_df, ["fingerprint"], "left"
    ).withColumn("component_id", component_id)


def _cluster_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint = simhash_fingerprint(text_or_empty(), config.shingle_words).alias(
        "fingerprint"
    )
    return assign_component_ids(
        materialize(docs.select(*key_columns(), fingerprint)), config
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shifted_words = [
            words[shift:] for shift in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _build_similarity_edges(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges that transitively connect all nodes with fingerprints within the radius."""
    masks = _choose_band_masks(distinct_df.count(), config).view(np.int64).tolist()
    band_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    bucketed_df = distinct_df.select(
        "*",
        posexplode(band_keys).alias("field", "lane"),
        bit_count("fingerprint").alias("ones"),
    )
    required_tiles = F.ceil(count("*") / config.tile_rows).alias("tiles")
    skewed_buckets = SummaryTable.of(
        bucketed_df.groupBy(*_BUCKET_COLUMNS).agg(required_tiles).filter("tiles > 1")
    )
    tiles_per_bucket = coalesce("tiles", lit(1))
    tiles_df = materialize(
        skewed_buckets.attach_to(bucketed_df, _BUCKET_COLUMNS, "left")
        .groupBy(
            *_BUCKET_COLUMNS,
            pmod(xxhash64("fingerprint"), tiles_per_bucket).alias("tile"),
        )
        .agg(collect_list(struct("fingerprint", "node")).alias("rows"))
        .select(
            *_BUCKET_COLUMNS,
            "tile",
            col("rows.fingerprint").alias("bits"),
            col("rows.node"),
        )
    )

    # Pair each tile with itself and with later tiles that share its band key and whose popcount
    # is within the radius.
    probes_df = tiles_df.select(
        "field",
        "lane",
        struct("ones", "tile").alias("origin"),
        col("bits").alias("other_bits"),
        col("node").alias("other_node"),
        explode(sequence("ones", col("ones") + config.radius)).alias("ones"),
    )
    probes_df = (
        skewed_buckets.attach_to(probes_df, _BUCKET_COLUMNS, "left")
        .withColumn(
            "tile", explode(sequence(lit(0).cast("long"), tiles_per_bucket - 1))
        )
        .filter(col("origin") <= struct("ones", "tile"))
    )
    tile_pairs_df = probes_df.join(tiles_df, [*_BUCKET_COLUMNS, "tile"]).select(
        "bits", "node", "other_bits", "other_node"
    )
    return tile_pairs_df.mapInArrow(partial(_compare_tiles, config.radius), EDGE_SCHEMA)


def _choose_band_masks(num_fingerprints: int, config: SimHashConfig) -> np.ndarray:
    """Return one bit mask per band, using the blocks per band that minimize the estimated cost.

    More blocks mean fewer rows per band key, but replicate each fingerprint across more bands. The
    cost model assumes that each replica costs as much as ``lane_rows`` comparisons.
    """
    radius = config.radius
    target_bits = log2(max(num_fingerprints / config.lane_rows, radius + 1))

    def get_block_width(blocks_per_band: int) -> int:
        return min(
            ceil(target_bits / blocks_per_band), 64 // (radius + blocks_per_band)
        )

    def estimate_cost(blocks_per_band: int) -> float:
        rows_per_key = num_fingerprints / 2 ** (
            blocks_per_band * get_block_width(blocks_per_band)
        )
        return comb(radius + blocks_per_band, blocks_per_band) * (
            config.lane_rows + rows_per_key
        )

    blocks_per_band = min(range(1, 65 - radius), key=estimate_cost)
    base_mask = (1 << get_block_width(blocks_per_band)) - 1
    stride = 64 // (radius + blocks_per_band)
    block_masks = [base_mask << i * stride for i in range(radius + blocks_per_band)]
    return np.array(
        [sum(band) for band in combinations(block_masks, blocks_per_band)], np.uint64
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_edge_batches(
        edges
        for batch in batches
        for tile_pair in zip(*batch.columns)
        for edges in _find_pairs_within_radius(
            radius, *(field.values.to_numpy() for field in tile_pair)
        )
    )


def _find_pairs_within_radius(
    radius: int,
    left_bits: np.ndarray,
    left_nodes: np.ndarray,
    right_bits: np.ndarray,
    right_nodes: np.ndarray,
) -> Iterator[Edges]:
    """Compare two tiles by Hamming distance, in chunks that fit in the CPU cache."""
    left_bits = left_bits.view(np.uint64)
    right_bits = right_bits.view(np.uint64)
    chunk_size = max(_PAIRS_PER_BATCH // len(right_bits), 1)
    for start in range(0, len(left_bits), chunk_size):
        distances = np.bitwise_count(
            left_bits[start : start + chunk_size, None] ^ right_bits
        )
        if distances.min() <= radius:
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right_bits)
            )
            yield contract_to_stars(
                left_nodes[start + left_idx], right_nodes[right_idx]
            )
