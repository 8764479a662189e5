"""Quality filtering using heuristic rules and an isolation forest over text statistics.

Random splits isolate outliers in few steps, so a short average path length flags low-quality
documents that no rule covers. Labels are used only to calibrate the anomaly score threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, inf, log2
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor, greatest, lit

from tierwise.llm.batches import as_bytes, coverage_mask, map_texts, make_struct_array
from tierwise.llm.columns import text_or_empty, expand_struct
from tierwise.llm.corpus import bounded_sample
from tierwise.llm.words import IS_NON_SPACE_BYTE, TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPEAT_NGRAM_SIZE = 3
_SCORE_STEPS = 1000
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_non_letters": digits + punctuation,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


@dataclass(frozen=True)
class IsolationForest:
    """Full binary trees stored one per array row; node ``n`` has children ``2n`` and ``2n + 1``.

    Attributes:
        low, high: Bounds of the range from which each node's split value was sampled.
        path: Expected path length for each leaf, stored at the bottom level of the tree.
        typical_path: Average path length for trees of this size, used to normalize scores.
        threshold: Anomaly score at or above which a document is rejected.
    """

    feature: np.ndarray
    low: np.ndarray
    split: np.ndarray
    high: np.ndarray
    path: np.ndarray
    typical_path: float
    threshold: float = inf

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of up to ``tree_rows`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        max_depth = ceil(log2(max(sample_size, 2)))
        varying_features = np.flatnonzero(np.ptp(points, axis=0))
        node_arrays = (
            np.full((trees, 2 << max_depth), fill_value)
            for fill_value in (0, -inf, inf, inf, 0.0)
        )
        forest = cls(*node_arrays, _average_path_length(max(sample_size, 2)))
        for tree in range(trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, node_points = stack.pop()
                if depth == max_depth or (node_points == node_points[:1]).all():
                    forest.path[tree, node << max_depth - depth] = (
                        depth + _average_path_length(len(node_points)) or 1
                    )
                    continue
                feature = varying_features[rng.integers(len(varying_features))]
                low = node_points[:, feature].min()
                high = node_points[:, feature].max()
                split = rng.uniform(low, high)
                forest.feature[tree, node], forest.split[tree, node] = feature, split
                forest.low[tree, node], forest.high[tree, node] = low, high
                is_above = node_points[:, feature] > split
                stack += [
                    (2 * node + side, depth + 1, node_points[is_above == side])
                    for side in (0, 1)
                ]
        return forest

    def scores(self, features: pa.Array) -> pa.Array:
        """Return anomaly scores: about 0.5 or less for inliers, approaching 1 for clear outliers.

        If a point outside a node's range had been in the training sample, the split could have
        fallen between it and that range. Its path terminates at the node with that probability,
        so points far outside the range score higher than points just outside it.
        """
        values = features.flatten().to_numpy()
        offsets = features.offsets.to_numpy()
        offsets = offsets[:-1] - offsets[0]
        total_length = np.zeros(len(features))
        trees = zip(self.feature, self.low, self.split, self.high, self.path)
        for feature, low, split, high, path in trees:
            node = np.ones(len(features), np.int64)
            reach_prob = np.ones(len(features))
            for depth in range(1, len(path).bit_length() - 1):
                value = values[offsets + feature[node]]
                gap = np.abs(value - np.clip(value, low[node], high[node]))
                stop_prob = (
                    reach_prob * gap / np.where(gap > 0, gap + (high - low)[node], 1)
                )
                total_length = total_length + stop_prob * depth
                reach_prob = reach_prob - stop_prob
                node = 2 * node + (value > split[node])
            total_length += reach_prob * path[node]
        return pa.array(2 ** (-total_length / len(self.path) / self.typical_path))


def with_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams
    that occur more than once. ``base_failed`` flags text that is too short or mostly such repeats.
    """
    stats = map_texts(
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        text_or_empty(),
    )
    n_words = col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return expand_struct(docs, stats).withColumn("base_failed", fails_rules)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    tree_rows: int = 32,
    seed: int = 0,
) -> IsolationForest:
    """Fit an isolation forest on documents that pass the rules, and calibrate its threshold.

    Training is unsupervised and samples at most ``trees * tree_rows`` documents. The threshold
    minimizes misclassifications over all labeled documents that pass the rules. If no threshold
    outperforms accepting everything, as when there are no labels, the forest rejects nothing.

    Args:
        stats_df: Output of ``with_quality_statistics``. It is read three times, so materialize it.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other rows are ignored.
        tree_rows: Sample size per tree. Keep it small so that even common types of low-quality
            document are isolated in most trees.
    """
    features_df = stats_df.filter("not base_failed").select(
        "doc_id", _features().alias("features")
    )
    sample = bounded_sample(
        features_df.drop("doc_id"), trees * tree_rows, seed
    ).toArrow()
    points = np.array(sample["features"].to_pylist() or [[0.0]])
    forest = IsolationForest.grow(points, trees, tree_rows, seed)

    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    score_bucket = floor(_anomaly_score(forest, col("features")) * _SCORE_STEPS)
    gains = np.zeros(_SCORE_STEPS + 2, np.int64)
    gain = F.sum(1 - 2 * col("quality").cast("int"))
    for bucket, bad_minus_good in (
        features_df.join(valid_labels, "doc_id")
        .groupBy(score_bucket)
        .agg(gain)
        .collect()
    ):
        gains[bucket] = bad_minus_good
    gain_by_threshold = np.cumsum(gains[::-1])[::-1]
    if gain_by_threshold.max() <= 0:
        return forest
    best_buckets = np.flatnonzero(gain_by_threshold == gain_by_threshold.max())
    return replace(
        forest, threshold=int(best_buckets[len(best_buckets) // 2]) / _SCORE_STEPS
    )


def score_quality(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``anomaly_score`` and ``kept``, true if the document passes the rules and the forest."""
    is_kept = ~col("base_failed") & (col("anomaly_score") < forest.threshold)
    return stats_df.withColumn(
        "anomaly_score", _anomaly_score(forest, _features())
    ).withColumn("kept", is_kept)


def _features() -> Column:
    """Build the vector of ratio features. Length and repeated words are handled by the rules."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_distinct_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        *((name, "word_chars") for name in _CHARACTER_CLASSES),
    ]
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in ratios
        )
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def anomaly_scores(points: pa.Array) -> pa.Array:
        return forest.scores(points)

    return arrow_udf(anomaly_scores, "double")(features)


def _average_path_length(n_points: int) -> float:
    """Return the expected leaf depth of a random binary tree over ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    word_ids = words.codes()
    doc_indices = words.owners()
    # Factorize each text's words, then bigrams, then trigrams, so n-grams are compared exactly.
    ngram_ids = _factorize(doc_indices * len(words) + word_ids)
    is_new_word = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    for shift in range(1, _REPEAT_NGRAM_SIZE):
        ngram_ids = _factorize(ngram_ids[:-1] * len(words) + word_ids[shift:])
    starts = words.windows(_REPEAT_NGRAM_SIZE)
    repeat_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]

    line_counts = np.zeros((2, len(texts)), np.int64)
    byte_counts = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(as_bytes(texts)):
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[:, row] = len(non_blank_lines), len(non_blank_lines) - len(
            set(non_blank_lines)
        )
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return make_struct_array(
        n_words=words.counts(),
        word_chars=pc.utf8_length(texts).to_numpy()
        - byte_counts[:, ~IS_NON_SPACE_BYTE].sum(axis=1),
        n_distinct_words=words.sums(is_new_word),
        n_repeat_words=words.sums(
            coverage_mask(repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(words))
        ),
        n_lines=line_counts[0],
        n_dup_lines=line_counts[1],
        **{
            name: byte_counts[:, list(chars.encode())].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as integer ids, assigned in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
