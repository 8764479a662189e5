"""Finding personal data by weak supervision, in DataFrame functions alone.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. Nobody says which
votes are right: expectation-maximisation infers each labeler's reliability from how they agree
(Dawid and Skene, 1979). The resulting soft labels train a naive Bayes span classifier, which adds
to the votes what no labeler looks at: the shape of a value and the words on either side of it.

Fitting is one pass that counts patterns of votes and features over all candidates. Finding is a
projection without any shuffle.
"""

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tierwise.functions.names import evaluate_once
from tierwise.llm.columns import text_or_empty
from tierwise.llm.personal_spans import (
    PII_TYPES,
    LABELERS,
    find_candidate_spans,
    get_pii_type_attribute,
    apply_labelers,
)
from tierwise.sources.scratch import materialize, scratch_scope

_BUCKETS_PER_KIND = 256
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTE_COUNT = 20
_PRIOR_FEATURE_COUNT = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted parameters of the span classifier. The defaults are the priors.

    Attributes:
        reliabilities: For each labeler, the probability that its vote is correct.
        feature_weights: Log-odds contribution of each hashed feature seen during training.
    """

    reliabilities: tuple[float, ...] = (_PRIOR_RELIABILITY,) * len(LABELERS)
    feature_weights: tuple[tuple[int, float], ...] = ()


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans. Only bounded aggregates reach the driver."""
    spans_df = docs.select(inline(_featurize_candidates()))
    with scratch_scope():
        pattern_counts_df = materialize(
            spans_df.groupBy("votes", "features").agg(F.count("*").alias("spans"))
        )
        vote_counts = pattern_counts_df.groupBy("votes").agg(F.sum("spans")).collect()
        reliabilities = estimate_reliabilities(sorted(map(tuple, vote_counts)))
        pii_probability = 1 / (1 + F.exp(-_vote_log_odds(col("votes"), reliabilities)))
        weights_df = _compute_feature_weights(
            pattern_counts_df.withColumn("personal", pii_probability * col("spans"))
        )
        return SpanClassifier(
            reliabilities, tuple(sorted(map(tuple, weights_df.collect())))
        )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each document.

    Each span has ``kind``, ``start``, ``end``, ``value``, ``score`` and ``is_certain``. Offsets are
    in code points and ``end`` is exclusive. Certain spans come first, and each group is ordered by
    kind and then start. Spans of different kinds may overlap. A null or empty text has no spans.

    Emails are certain and always reported, as are IP addresses, card numbers and phone numbers that
    pass digit validation. Any other candidate is reported if it scores at least ``threshold``; if
    it fails digit validation, its kind is prefixed with ``possible_``.
    """
    weights = [0.0] * (len(PII_TYPES) * _BUCKETS_PER_KIND)
    for feature, weight in classifier.feature_weights:
        weights[feature] = weight
    weight_array = split(lit(",".join(map(str, weights))), ",").cast("array<double>")

    def score_span(span: Column) -> Column:
        weight_sum = aggregate(
            span["features"], lit(0.0), lambda acc, idx: acc + weight_array[idx]
        )
        # A span's features are highly correlated, so average their weights instead of summing.
        log_odds = weight_sum / size(span["features"])
        log_odds += _vote_log_odds(span["votes"], classifier.reliabilities)
        validation_vote = span["votes"][LABELERS.index("check_digits")]
        kind_prefix = when(validation_vote < 0, "possible_").otherwise("")
        return struct(
            concat(kind_prefix, get_pii_type_attribute(span["kind"], "name")).alias(
                "kind"
            ),
            *(span[name].alias(name) for name in ("start", "end", "value")),
            (1 / (1 + F.exp(-log_odds))).alias("score"),
            (validation_vote > 0).alias("is_certain"),
        )

    def filter_spans(spans: Column) -> Column:
        likely_spans = F.filter(
            spans, lambda span: ~span["is_certain"] & (span["score"] >= threshold)
        )
        return concat(F.filter(spans, lambda span: span["is_certain"]), likely_spans)

    return docs.withColumn(
        "spans",
        evaluate_once(transform(_featurize_candidates(), score_span), filter_spans),
    )


def mask_spans(annotated_df: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its kind, e.g. ``[email]``.

    Overlapping spans are merged and use the first span's placeholder. A null text becomes empty.
    """
    text = text_or_empty()
    sorted_spans = expr(
        "array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    )

    def mask_next_span(acc: Column, span: Column) -> Column:
        gap_text = substr(text, acc.end + 1, span.start - acc.end)
        masked_text = concat(acc.text, gap_text, format_string("[%s]", span.kind))
        return struct(
            when(span.start >= acc.end, masked_text).otherwise(acc.text).alias("text"),
            greatest(acc.end, span.end).alias("end"),
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc.text, substr(text, acc.end + 1))

    initial_value = struct(lit("").alias("text"), lit(0).alias("end"))
    return annotated_df.withColumn(
        "text",
        aggregate(sorted_spans, initial_value, mask_next_span, append_remaining_text),
    )


def estimate_reliabilities(
    vote_counts: list[tuple[list[int], int]],
) -> tuple[float, ...]:
    """Estimate labeler reliabilities by expectation-maximisation over (votes, span count) pairs.

    Assumes a 50% prior that a span is PII and that labeler errors are independent. Spans with a
    single vote are ignored because they say nothing about the labeler's reliability. Estimates are
    clipped so that no labeler is worse than chance.
    """
    vote_counts = [
        (votes, count) for votes, count in vote_counts if sum(map(abs, votes)) > 1
    ]
    reliabilities = SpanClassifier().reliabilities
    while True:
        correct_votes = [_PRIOR_VOTE_COUNT * _PRIOR_RELIABILITY] * len(LABELERS)
        total_votes = [_PRIOR_VOTE_COUNT] * len(LABELERS)
        for votes, count in vote_counts:
            log_odds = sum(
                vote * _log_odds(reliability)
                for vote, reliability in zip(votes, reliabilities)
            )
            for labeler, vote in enumerate(votes):
                correct_votes[labeler] += (
                    abs(vote) * count / (1 + exp(-vote * log_odds))
                )
                total_votes[labeler] += abs(vote) * count
        previous = reliabilities
        reliabilities = tuple(
            min(max(correct / total, 0.5), 0.99)
            for correct, total in zip(correct_votes, total_votes)
        )
        if (
            max(abs(new - old) for new, old in zip(reliabilities, previous))
            < _TOLERANCE
        ):
            return reliabilities


def _featurize_candidates() -> Column:
    """Return the candidate spans in a document's text, with labeler votes and hashed features."""

    def featurize_span(span: Column) -> Column:
        shape = regexp_replace(
            regexp_replace(span["value"], r"\p{L}+", "a"), "[0-9]", "9"
        )
        raw_features = (
            shape,
            left(span["value"], lit(2)),
            regexp_extract(lower(span["before"]), r"(\p{L}*)\P{L}*$", 1),
            regexp_extract(lower(span["after"]), r"\p{L}+", 0),
        )
        bucket_offset = span["kind"] * _BUCKETS_PER_KIND
        hashed_features = (
            bucket_offset + pmod(F.hash(lit(i), feature), _BUCKETS_PER_KIND)
            for i, feature in enumerate(raw_features)
        )
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "value")),
            apply_labelers(span).alias("votes"),
            array(*hashed_features).alias("features"),
        )

    return transform(find_candidate_spans(text_or_empty()), featurize_span)


def _compute_feature_weights(pattern_counts_df: DataFrame) -> DataFrame:
    """Return each feature's smoothed log odds ratio against the base PII rate for its kind."""
    feature_counts_df = (
        pattern_counts_df.select(
            explode("features").alias("feature"), "personal", "spans"
        )
        .groupBy("feature")
        .agg(F.sum("personal").alias("personal"), F.sum("spans").alias("spans"))
    )
    kind_window = Window.partitionBy(floor(col("feature") / _BUCKETS_PER_KIND))
    base_rate = F.sum("personal").over(kind_window) / F.sum("spans").over(kind_window)
    feature_rate = (col("personal") + _PRIOR_FEATURE_COUNT * base_rate) / (
        col("spans") + _PRIOR_FEATURE_COUNT
    )
    return feature_counts_df.select(
        "feature",
        F.round(
            F.log(feature_rate / (1 - feature_rate))
            - F.log(base_rate / (1 - base_rate)),
            4,
        ),
    )


def _vote_log_odds(votes: Column, reliabilities: tuple[float, ...]) -> Column:
    return sum(
        votes[labeler] * _log_odds(reliability)
        for labeler, reliability in enumerate(reliabilities)
    )


def _log_odds(probability: float) -> float:
    return log(probability / (1 - probability))
