"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-rank latent vector, and every pair of terms in a text adds
the dot product of their vectors. This lets an insult and the mention of a group score higher
together than they do separately.

Terms are the lowercased words of a text and their stems, as 64-bit hashes. Spark computes their
document frequencies over the training examples, and only terms significantly associated with the
label become features. Without this feature selection, noise from the thousands of benign words in
a long text would outweigh the few informative ones.

The second and third occurrences of a word or stem are separate terms, and each doubling of text
length is a feature too. This distinguishes repetition in a short text from an incidental match in
a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from tierwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    expand_ranges,
    iter_slices,
)
from tierwise.llm.columns import text_or_empty
from tierwise.llm.corpus import bounded_sample
from tierwise.llm.words import TokenizedTexts, mix64
from tierwise.sources.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.3

_IS_TERM_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_FREQUENCY = 3
_LENGTH_THRESHOLDS = 1 << np.arange(5, 16)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the factorization machine.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_terms: Maximum number of terms to select as features.
        min_evidence: Minimum likelihood-ratio statistic against the label for a term to be selected.
        rank: Dimension of the latent vectors; 0 gives a purely linear model.
        penalty: Regularisation strength (L1 on weights, L2 on latent vectors), relative to the loss
            of one example.
        dropout: Fraction of an example's terms dropped at each step, so that a term that usually
            co-occurs with others is also predictive on its own.
    """

    max_examples: int = 40_000
    max_terms: int = 2_048
    min_evidence: float = 12.0
    rank: int = 4
    penalty: float = 0.3
    dropout: float = 0.3
    steps: int = 600
    batch_rows: int = 512
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters, with one weight and one column of factors per feature.

    The features are the sorted term hashes, followed by the length thresholds.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(
        self, row_idx: np.ndarray, term: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return each row's probability of label 1 and latent vector sum from (row, term) pairs."""
        vectors = self.factors[:, term]
        sums = _sum_by_index(row_idx, vectors, n_rows)
        # The pairwise interactions total (square of the sum - sum of the squares) / 2.
        unary = self.weights[term] - (vectors**2).sum(axis=0) / 2
        logit = (
            self.bias + np.bincount(row_idx, unary, n_rows) + (sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logit / 2)) / 2, sums

    def toxicity_scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.predict(
                *_flatten_with_row_indices(_extract_feature_indices(self.terms, texts)),
                len(texts),
            )[0]
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a factorization machine on a bounded sample of the labelled documents.

    Examples are deduplicated by text and label. With no examples, every text scores 0.01.

    Args:
        labels: ``doc_id`` and ``toxic`` columns. Rows where ``toxic`` is not 0 or 1 are ignored.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, config.max_examples, config.seed)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    with scratch_scope():
        examples = materialize(
            texts.join(sampled_labels, "doc_id").drop("doc_id").distinct()
        )
        if examples.count() > config.max_examples:
            # The join can fan out because many texts may share one labelled doc_id.
            examples = materialize(
                bounded_sample(examples, config.max_examples, config.seed)
            )
        terms = _select_top_terms(examples, config)
        features = map_texts(
            partial(_extract_feature_indices, terms), "array<int>", col("text")
        )
        table = examples.select(xxhash64("text", "toxic"), features, "toxic").toArrow()
    _, features, toxic = table.sort_by(table.column_names[0]).columns
    return _fit(terms, features.combine_chunks(), toxic.to_numpy(), config)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Only the ``text`` column is used, without truncation. A null or empty text gets the same score
    as any short text with no known terms.
    """
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", _score(model)).withColumn("predicted", predicted)


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, without adding columns."""
    return docs.filter(_score(model) < threshold)


def _score(model: FactorizationMachine) -> Column:
    return map_texts(model.toxicity_scores, "double", text_or_empty())


def _select_top_terms(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the terms most strongly associated with the label, by Dunning's G statistic."""
    n_toxic, n_total = examples.agg(count_if(col("toxic") == 1), count("*")).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = (
            n * log(try_divide(n, trials)) for n in (successes, trials - successes)
        )
        return sum(coalesce(part, lit(0)) for part in parts)

    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("seen")
    split_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    top_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "term long, toxic long, seen long"
        )
        .groupBy("term")
        .agg(
            (2 * (split_ll - log_likelihood(lit(n_toxic), lit(n_total)))).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "term")
        .take(config.max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return TokenizedTexts.of(normalised, _IS_TERM_BYTE)


def _hash_term_occurrences(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem occurrence."""
    row_idx = words.owners()
    lengths = words.ends - words.starts
    prefixes = words.heads(8)
    rows, hashes = [row_idx], [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        has_stem = np.flatnonzero(lengths >= stem_length)
        row_idx = row_idx[has_stem]
        lengths = lengths[has_stem]
        prefixes = prefixes[has_stem]
        rows.append(row_idx)
        hashes.append(mix64(prefixes << 64 - 8 * stem_length))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _terms(row_idx: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert occurrences to distinct terms per text. Repeats differ only in the low hash bits."""
    encoded = pa.array(hashes).dictionary_encode()
    pairs, counts = np.unique(
        row_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    counts = np.minimum(counts, _MAX_TERM_FREQUENCY)
    pairs = np.repeat(pairs, counts)
    repeat_idx = expand_ranges(np.zeros_like(counts), counts)
    return pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF] ^ repeat_idx


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and total document frequencies for each slice of examples."""
    for examples in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        row_idx, hashes = _terms(*_hash_term_occurrences(_tokenize(examples["text"])))
        encoded = pa.array(hashes).dictionary_encode()
        term_idx = encoded.indices.to_numpy()
        is_toxic = examples["toxic"].to_numpy()[row_idx] == 1
        doc_freq = np.bincount(term_idx)
        toxic_freq = np.bincount(term_idx[is_toxic], minlength=len(doc_freq))
        yield pa.record_batch(
            {"term": encoded.dictionary, "toxic": toxic_freq, "seen": doc_freq}
        )


def _extract_feature_indices(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's feature indices: matches in sorted ``terms``, then length thresholds."""
    words = _tokenize(texts)
    row_idx, hashes = _hash_term_occurrences(words)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[terms >> 64 - _PREFILTER_BITS] = True
    candidates = np.flatnonzero(prefilter[hashes >> 64 - _PREFILTER_BITS])
    row_idx, hashes = _terms(row_idx[candidates], hashes[candidates])
    feature_idx = np.searchsorted(terms[:-1], hashes)
    is_known = terms[feature_idx] == hashes

    length_row_idx, threshold_idx = np.nonzero(
        words.counts()[:, None] >= _LENGTH_THRESHOLDS
    )
    row_idx = np.concatenate([row_idx[is_known], length_row_idx])
    feature_idx = np.concatenate(
        [feature_idx[is_known], len(terms) + threshold_idx]
    ).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_idx[np.lexsort((feature_idx, row_idx))]
    )


def _flatten_with_row_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_idx, lists.flatten().to_numpy()


def _sum_by_index(index: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    sums = [np.bincount(index, values, size) for values in columns]
    return np.array(sums, float).reshape(len(columns), size)


def _fit(
    terms: np.ndarray, features: pa.Array, toxic: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise the regularised log loss with mini-batch Adam and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    base_rate = (toxic.sum() + 0.01) / (len(toxic) + 1)
    n_features = len(terms) + len(_LENGTH_THRESHOLDS)
    parameters = (
        np.log([base_rate / (1 - base_rate)]),
        np.zeros(n_features),
        rng.normal(0, 0.01 if len(terms) else 0, (config.rank, n_features)),
    )
    model = FactorizationMachine(terms, *parameters)
    if not len(terms):
        return model

    penalty = config.penalty / len(toxic)
    batch_size = min(config.batch_rows, len(toxic))
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1):
        batch_idx = rng.choice(len(toxic), batch_size, replace=False)
        row_idx, feature_idx = _flatten_with_row_indices(features.take(batch_idx))
        keep_mask = rng.random(len(row_idx)) >= config.dropout
        row_idx = row_idx[keep_mask]
        feature_idx = feature_idx[keep_mask]
        probabilities, sums = model.predict(row_idx, feature_idx, batch_size)
        error = (probabilities - toxic[batch_idx]) / batch_size
        factor_grads = error[row_idx] * (
            sums[:, row_idx] - model.factors[:, feature_idx]
        )
        gradients = (
            error.sum(),
            np.bincount(feature_idx, error[row_idx], n_features)
            + penalty * np.sign(model.weights),
            _sum_by_index(feature_idx, factor_grads, n_features)
            + 2 * penalty * model.factors,
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
            param -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return model
