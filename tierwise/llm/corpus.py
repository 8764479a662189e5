"""Helpers for sampling documents, materializing annotations and joining them to the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tierwise.functions.names import unique_column_name
from tierwise.llm.columns import text_or_empty
from tierwise.operators.joins import broadcast_if_small
from tierwise.session import default_settings
from tierwise.sources.scratch import ScratchFolder, materialize, scratch_scope

DOC_KEY = ("doc_id", "variant")

# Without this setting, shuffle files stay on disk until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def key_columns() -> list[Column]:
    """Return the document join key: ``doc_id`` and a text hash that disambiguates shared IDs."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select the key and text of documents with a non-null ID."""
    return docs.filter(col("doc_id").isNotNull()).select(
        *key_columns(), text_or_empty().alias("text")
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete intermediate scratch and shuffle files."""
    path = f"{ScratchFolder(spark).path}/rows"
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``annotations``, which has at most one row per key, as a single struct column.

    The struct is null for unmatched documents. ``output_col`` must not already exist in ``docs``.
    The key is computed before the join, so the text is not shuffled unless it is used downstream.
    """
    nested_annotations = annotations.select(
        struct(*annotations.columns).alias(output_col)
    )
    key_col = unique_column_name("key", docs, nested_annotations)
    join_condition = [
        col(output_col)[field] == col(key_col)[field] for field in DOC_KEY
    ]
    return (
        docs.withColumn(key_col, struct(*key_columns()))
        .join(nested_annotations, join_condition, "left")
        .drop(key_col)
    )


def keep_representatives(
    docs: DataFrame, members: DataFrame, representative_col: str
) -> DataFrame:
    """Drop documents represented by another document, and deduplicate repeated rows.

    Args:
        members: One row, with its document key, for each row of ``docs`` that belongs to a group.
        representative_col: The column of ``members`` holding the ID of the document to keep.
    """
    is_replaced = bool_or(col("doc_id") != col(representative_col)).alias("is_replaced")
    duplicate_keys = materialize(
        members.filter(col("doc_id").isNotNull())
        .groupBy(*DOC_KEY)
        .agg(is_replaced, count("*").alias("rows"))
        .filter("is_replaced or rows > 1")
        .drop("rows")
    )
    status_col = unique_column_name("verdict", docs)
    annotated_docs = join_annotations(
        docs, broadcast_if_small(duplicate_keys), status_col
    )
    unique_docs = annotated_docs.filter(col(status_col).isNull()).drop(status_col)
    if duplicate_keys.filter("not is_replaced").isEmpty():
        return unique_docs

    repeated_docs = annotated_docs.filter(~col(status_col)["is_replaced"]).drop(
        status_col
    )
    grouped = repeated_docs.select(*key_columns(), struct("*").alias("row")).groupBy(
        *DOC_KEY
    )
    return unique_docs.union(
        grouped.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )


def hash_sample_filter(
    sample_hash: Column, sample_size: int, total_rows: Column
) -> Column:
    """Build a hash pre-filter that oversamples ``sample_size`` but leaves few rows to sort."""
    return pmod(sample_hash, greatest(total_rows, lit(1))) < 2 * sample_size + 32


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hashing their values, independent of row order."""
    sample_hash = xxhash64(lit(seed), *df.columns)
    candidates = df.filter(hash_sample_filter(sample_hash, limit, lit(df.count())))
    return candidates.distinct().orderBy(sample_hash).limit(limit)
