"""Helpers for building small test corpora and collecting results."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ri to mu sen ho ya ne shi".split(),
    "bb": "ber lich ung sch eit pf tz ach ver".split(),
    "cc": "eau oi què ment é ier aux çon vi".split(),
}


def create_documents_df(
    spark: SparkSession, texts, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or a dict of texts by id."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one of the synthetic languages."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``: scalars for one column, else tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
