"""Preprocess a text corpus: filter toxic documents, deduplicate, mix sources and tokenize.

Each stage takes a SparkSession, the output of the previous stage and the corpus directory. All but
the last preserve the input schema. Null and empty texts count as duplicates of each other; one of
them reaches source mixing, where it contributes no tokens. Exact deduplication collapses identical
rows into one. Rows with a null id are never treated as duplicates. Empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tierwise.llm.exact_copies import drop_exact_duplicates
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_copies import drop_near_duplicates
from tierwise.llm.queries import MIXTURE, read_table, train_toxicity_model
from tierwise.llm.sentence_pieces import encode, load_transducer
from tierwise.llm.toxicity import drop_toxic
from tierwise.session import build_session
from tierwise.sources.scratch import ScratchFolder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mixture, returning one row per occurrence."""
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return mix_sources(packed_df, MIXTURE).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token ids."""
    return encode(docs, load_transducer(spark)).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("sentencepiece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared scratch storage and kept until the next stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = ScratchFolder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/documents.parquet")
        if previous_folder:
            previous_folder.remove()
        docs = read_table(spark, folder.path, "documents")
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create for the encoded documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)
