"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains the ``documents``, ``labels`` and ``pages`` tables. A quarter of the documents,
selected by a hash of their id, is held out from all training for model evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tierwise.llm.columns import lower_ascii, text_or_empty
from tierwise.llm.exact_copies import mark_exact_duplicates
from tierwise.llm.language import identify_language, train_dictionaries
from tierwise.llm.main_text import extract_main_text
from tierwise.llm.mixing import Mixture, mix_sources
from tierwise.llm.near_copies import group_near_duplicates
from tierwise.llm.personal_data import find_personal_data, fit_span_classifier
from tierwise.llm.quality import (
    fit_quality_model,
    score_quality,
    with_quality_statistics,
)
from tierwise.llm.repeated_passages import remove_repeats
from tierwise.llm.sentence_pieces import encode, load_transducer
from tierwise.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from tierwise.sources.scratch import materialize

_SOURCES_BY_DOMAIN = {"web": range(10), "news": range(10, 16), "books": range(16, 20)}
MIXTURE = Mixture(
    domains={
        f"src{source_id}": domain
        for domain in _SOURCES_BY_DOMAIN
        for source_id in _SOURCES_BY_DOMAIN[domain]
    },
    domain_weights={"web": 5, "news": 3, "books": 2},
    language_weights={"en": 10, "de": 4, "fr": 4, "es": 2},
    source_weights={"src0": 3},
    share=0.8,
    max_epochs=2,
    seed=42,
)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too low to trust."""
    docs = read_table(spark, folder, "documents")
    dictionaries = train_dictionaries(docs.filter(~_is_held_out()))
    return identify_language(docs, dictionaries).select(
        "doc_id",
        _is_held_out(),
        col("best_language").alias("lang_pred"),
        "score",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the certain spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_spans(pii_type: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == pii_type)).cast("long")

    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(F.filter("spans", lambda span: span.is_certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture."""
    mixed_df = mix_sources(read_table(spark, folder, "documents"), MIXTURE)
    return mixed_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a hash of the remainder."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep per group."""
    text_hash = sha2(lower_ascii(text_or_empty()), 256)
    docs = read_table(spark, folder, "documents").withColumn("text_sha256", text_hash)
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and prediction for each document."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return scored_df.select("doc_id", _is_held_out(), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    stats_df = materialize(with_quality_statistics(docs).drop("text"))
    forest = fit_quality_model(stats_df, _read_training_labels(spark, folder))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(stats_df, forest).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", fingerprint_hex)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded_df = encode(read_table(spark, folder, "documents"), load_transducer(spark))
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def train_toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    """Train the toxicity model on the labeled documents in the training split."""
    return fit_toxicity_model(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
