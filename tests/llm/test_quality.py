import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import create_df
from tierwise.llm.quality import (
    IsolationForest,
    fit_quality_model,
    score_quality,
    with_quality_statistics,
)
from tierwise.sources.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word * 5 for word in text.split()),
)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b ", "é#", "<😀>", " ", "\n", "\r\n", "\x0b", " ", "a b c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    texts = dict(
        enumerate(
            [*map(" ".join, boundary_cases), *texts, None, generate_text(rng, 200_000)]
        )
    )
    actual = collect_by_doc_id(
        with_quality_statistics(create_documents_df(spark, texts)), *COUNT_COLUMNS
    )
    assert actual == {
        doc_id: plain.compute_rule_statistics(text) for doc_id, text in texts.items()
    }
    assert [actual[doc_id][-1] for doc_id in range(4)] == [True, False, False, True]


def test_isolation_forest_scores_outlier_above_inlier():
    points = np.random.default_rng(1).normal(size=(500, 3))
    forest = IsolationForest.grow(points, trees=100, tree_rows=256, seed=1)
    inlier_score, outlier_score = forest.scores(
        pa.array([[0.0] * 3, [6.0] * 3])
    ).to_pylist()
    assert inlier_score < 0.45 and outlier_score > 0.65


@pytest.fixture(scope="module")
def measured(spark):
    rng = random.Random(2)
    texts = {doc_id: generate_text(rng, rng.randint(80, 400)) for doc_id in range(600)}
    texts |= {
        doc_id: TEXT_CORRUPTIONS[doc_id % 3](texts[doc_id])
        for doc_id in range(0, 600, 10)
    }
    return materialize(
        with_quality_statistics(
            create_documents_df(spark, texts | {600: "too short", 601: None})
        )
    )


def test_fitted_threshold_generalizes_to_held_out_documents(spark, measured):
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(300)]
    forest = fit_quality_model(
        measured,
        create_df(spark, LABELS_SCHEMA, [*labels, labels[0], (None, 0), (301, None)]),
    )
    is_kept = collect_by_doc_id(score_quality(measured, forest), "kept")
    assert sum(is_kept[doc_id] != (doc_id % 10 > 0) for doc_id in range(300, 600)) <= 6
    assert not is_kept[600] and not is_kept[601]


def test_only_base_rules_reject_without_low_quality_labels(spark, measured):
    forest = fit_quality_model(measured, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert score_quality(measured, forest).filter("kept = base_failed").isEmpty()
