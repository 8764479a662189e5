import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    create_materialized_df,
)
from tierwise.llm.mixing import Mixture, allocate_budgets, mix_sources

SUPPLY_SCHEMA = "domain string, lang string, source string, supply bigint"
DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LEAVES = [
    ("web", "en", "crawl", 1000),
    ("web", "en", "forum", 10),
    ("web", "de", "crawl", 100),
    ("books", "en", "novels", 2000),
]


def compute_budgets(spark, leaves=LEAVES, **mixture_kwargs) -> list[int]:
    budgets_df = allocate_budgets(
        create_df(spark, SUPPLY_SCHEMA, leaves), Mixture(**mixture_kwargs)
    )
    budget_by_leaf = {row[:4]: row[4] for row in rows_of(budgets_df)}
    return [budget_by_leaf[leaf] for leaf in leaves]


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (80, [10, 10, 20, 40]),
        (
            400,
            [90, 10, 100, 200],
        ),  # The forum's shortfall is reallocated only to its sibling.
        (
            1000,
            [390, 10, 100, 500],
        ),  # The German shortfall goes to English in the same domain.
        (
            3000,
            [1000, 10, 100, 1890],
        ),  # Books get extra only once the web domain is exhausted.
        (9000, [1000, 10, 100, 2000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_other_branches(
    spark, tokens, expected
):
    assert compute_budgets(spark, tokens=tokens) == expected


def test_budgets_respect_weights_epochs_and_excluded_nodes(spark):
    weights = {"domain_weights": {"web": 3}, "language_weights": {"de": 0}}
    assert compute_budgets(spark, tokens=400, max_epochs=4, **weights) == [
        260,
        40,
        0,
        100,
    ]


def test_tied_leaves_get_integer_budgets_that_sum_to_total(spark):
    budgets = compute_budgets(
        spark, [("web", None, source, 50) for source in ("a", "b", None)], tokens=100
    )
    assert sorted(budgets) == [33, 33, 34]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["big"] * 300 + ["small"] * 20 + [None] * 100
    rows = [
        (doc_id, "word " * rng.randint(1, 30), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return create_materialized_df(
        spark,
        DOCS_SCHEMA,
        rows + [(900, None, "en", "small"), (901, " ", "en", "small")],
    )


def test_each_leaf_samples_epochs_in_order_until_budget_is_met(docs, large_scale):
    mixed_rows = mix_sources(docs, Mixture(tokens=2400, max_epochs=3)).collect()
    for source in ("big", "small", None):
        assert (
            800 <= sum(row.n_tokens for row in mixed_rows if row.source == source) < 830
        )
    small_epoch_counts = Counter(
        row.epoch for row in mixed_rows if row.source == "small"
    )
    assert (
        small_epoch_counts[0] == small_epoch_counts[1] == 20 > small_epoch_counts[2] > 0
    )
    assert {row.epoch for row in mixed_rows if row.source != "small"} == {0}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


def test_sampling_is_deterministic_per_seed_and_monotonic_in_budget(docs):
    def sample_doc_ids(df, **mixture_kwargs) -> set:
        return set(rows_of(mix_sources(df, Mixture(**mixture_kwargs)).select("doc_id")))

    baseline = sample_doc_ids(docs, tokens=600)
    assert (
        sample_doc_ids(docs.repartition(5), tokens=600)
        == baseline
        != sample_doc_ids(docs, tokens=600, seed=1)
    )
    assert baseline < sample_doc_ids(docs, tokens=1200)


def test_supports_custom_token_counts_and_does_not_shuffle_text(docs, capsys):
    mixed_df = mix_sources(docs, Mixture(tokens=30), tokens=lit(1))
    assert_same_rows(
        mixed_df.groupBy("source").count(), [("big", 10), ("small", 10), (None, 10)]
    )
    assert "partitioning(" not in get_query_plan(mixed_df, capsys)


def test_rejects_invalid_mixture_config():
    for invalid_kwargs in (
        {"max_epochs": 0},
        {"share": -1},
        {"source_weights": {"a": float("nan")}},
    ):
        with pytest.raises(ValueError):
            Mixture(**invalid_kwargs)
