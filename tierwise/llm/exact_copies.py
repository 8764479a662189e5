"""Exact deduplication by most-significant-digit radix partitioning.

Documents are first grouped by length. Each pass splits every group by the next chunk of bytes (the
radix digit). Singleton groups are unique and are dropped; a group whose texts are fully consumed
is a set of duplicates. Raw bytes are compared, so hash collisions cannot cause false matches.

The chunk size grows with each pass: most texts are eliminated after a few dozen bytes, and long
duplicates need few passes. Groups are only counted, using partial aggregation, and are never
collected into a single task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring,
)

from tierwise.functions.names import unique_column_name
from tierwise.llm.columns import lower_ascii
from tierwise.llm.corpus import (
    DOC_KEY,
    join_annotations,
    select_keyed_docs,
    keep_representatives,
    materialize_with_cleanup,
)
from tierwise.operators.joins import broadcast_if_small, join_dimension
from tierwise.sources.scratch import materialize

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 4 << 20

Normaliser = Callable[[Column], Column]


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Group rows by normalised text and annotate each row with its group's representative.

    Null and empty texts are equal. Repeated rows each count toward ``group_size`` and get the same
    result. A row with a null ID forms its own group.

    Adds:
        keep_id: The largest ``doc_id`` in the group.
        group_size: The number of rows in the group.
        kept: Whether the row's ``doc_id`` equals ``keep_id``.
    """
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_members(docs, normalise).distinct()
    )
    annotation_col = unique_column_name("copies", docs)
    doc_id = col("doc_id").cast("long")
    keep_id = coalesce(col(annotation_col)["keep_id"], doc_id)
    output_cols = {
        "keep_id": keep_id,
        "group_size": coalesce(col(annotation_col)["group_size"], lit(1)),
        "kept": keep_id.eqNullSafe(doc_id),
    }
    return (
        join_annotations(docs, broadcast_if_small(duplicates), annotation_col)
        .withColumns(output_cols)
        .drop(annotation_col)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Return the rows ``mark_exact_duplicates`` keeps, unchanged, deduplicating repeated rows."""
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_members(docs, normalise)
    )
    return keep_representatives(docs, duplicates, "keep_id")


def _find_duplicate_members(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Return the key, ``keep_id`` and ``group_size`` of each row whose text is not unique."""
    text_bytes = normalise(col("text")).cast("binary")
    candidates = select_keyed_docs(docs).select(*DOC_KEY, text_bytes.alias("rest"))
    candidates = candidates.withColumn("group", length("rest").cast("long"))
    duplicate_dfs, chunk_bytes = [], FIRST_DIGIT_BYTES
    while True:
        members = _refine_groups(candidates, chunk_bytes)
        duplicate_dfs.append(
            members.filter("has_ended").select(*DOC_KEY, "keep_id", "group_size")
        )
        candidates = members.filter("not has_ended").select(*DOC_KEY, "group", "rest")
        if candidates.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)
        chunk_bytes = min(chunk_bytes * DIGIT_GROWTH, MAX_DIGIT_BYTES)


def _refine_groups(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each group by the next ``chunk_bytes`` bytes and drop singleton groups."""
    df = df.withColumn("digit", substring("rest", 1, chunk_bytes))
    subgroups = materialize(
        df.groupBy("group", "digit")
        .agg(count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        .filter("group_size > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )
    members = join_dimension(
        df, broadcast_if_small(subgroups), ["group", "digit"], "inner"
    ).select(
        *DOC_KEY,
        "keep_id",
        "group_size",
        col("subgroup").alias("group"),
        (length("rest") <= chunk_bytes).alias("has_ended"),
        substr("rest", lit(chunk_bytes + 1)).alias("rest"),
    )
    return materialize(members)
