import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import plain
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, create_materialized_df
from tierwise.llm import near_copies
from tierwise.llm.components import connected_components
from tierwise.llm.near_copies import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    assign_component_ids,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(6)]
    near_duplicates = [f"{text} and\tmore" for text in originals]
    short_texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "a b c",
        "a b c d",
        "É é x y z",
        "x " * 9,
    ]
    texts = dict(
        enumerate(
            originals + near_duplicates + short_texts + [generate_text(rng, 20_000)]
        )
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    components = plain.hamming_components(fingerprints, 3)
    assert len(set(components.values())) < len(texts) - 6
    actual = collect_by_doc_id(
        group_near_duplicates(create_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert actual == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id in texts
    }


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(lane_rows=1, tile_rows=4),
        SimHashConfig(radius=0),
        SimHashConfig(radius=6, lane_rows=9),
        SimHashConfig(radius=12, lane_rows=1),
    ],
)
def test_components_match_brute_force_for_any_tiling(spark, large_scale, settings):
    rng = random.Random(2)
    values = [0, 1, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(300):
        values.append(flip_random_bits(rng, rng.choice(values), rng.randint(0, 5)))
    values += [flip_random_bits(rng, values[10], 2) for _ in range(100)] + [
        values[11]
    ] * 100
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    fingerprints_df = create_materialized_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(fingerprints[doc_id])) for doc_id in fingerprints],
    )
    actual = collect_by_doc_id(
        assign_component_ids(fingerprints_df, settings), "component_id"
    )
    assert actual == plain.hamming_components(fingerprints, settings.radius)


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**9, 5 * 10**10, 10**12, 10**13])
def test_band_masks_bound_bucket_size_and_cover_all_pairs_within_radius(fingerprints):
    config = SimHashConfig()
    masks = near_copies._choose_band_masks(fingerprints, config)
    assert len(masks) <= 20
    assert fingerprints >> int(np.bitwise_count(masks).min()) <= 4 * config.lane_rows
    bit_flips = [
        sum(1 << position for position in positions)
        for positions in combinations(range(64), 3)
    ]
    assert (np.array(bit_flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()


def test_dense_cluster_produces_sparse_edges_instead_of_all_pairs(spark):
    cluster = [
        (a * 64 + b, to_signed_int64(1 << a | 1 << b))
        for a in range(64)
        for b in range(a)
    ]
    edges_df = near_copies._build_similarity_edges(
        create_materialized_df(spark, "node bigint, fingerprint bigint", cluster),
        SimHashConfig(),
    )
    assert len(cluster) - 1 <= edges_df.count() < 10 * len(cluster)


def test_components_merge_across_tasks(spark, large_scale):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    rng.shuffle(edges)
    edges_df = create_df(spark, "node bigint, parent bigint", edges).repartition(4)
    root_by_node = plain.components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert_same_rows(connected_components(edges_df, links_per_task=30), expected)


def test_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    rows = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (5, "x y z"),
        (None, "a b c"),
        (7, None),
        (8, ""),
    ]
    docs = create_documents_df(spark, rows)
    assert_same_rows(drop_near_duplicates(docs), rows[2:6])
    null_id_df = group_near_duplicates(docs).filter(col("doc_id").isNull())
    assert_same_rows(
        null_id_df, [(None, to_signed_int64(plain.simhash("a b c")), None)]
    )
