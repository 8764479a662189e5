"""Encode and decode documents with a SentencePiece model."""

import os
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tierwise.llm.batches import map_texts, make_struct_array
from tierwise.llm.columns import text_or_empty, expand_struct
from tierwise.llm.piece_model import SentencePieceModel
from tierwise.llm.transducer import Transducer, compile_transducer
from tierwise.sources.folders import Folder

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 256


def load_transducer(spark: SparkSession, path: str | None = None) -> Transducer:
    """Load and compile a model from any path Spark can read. Executors do not need the file.

    Args:
        path: Defaults to ``DEFAULT_MODEL`` in the local directory given by ``TOKENIZER_DIR``.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    folder, _, filename = str(path).rpartition("/")
    if not (content := Folder(spark, folder or ".").read(filename)):
        raise FileNotFoundError(f"there is no SentencePiece model at {path}")
    return compile_transducer(SentencePieceModel.parse(content))


def encode(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Tokenize each text in full, without BOS or EOS tokens. Null text produces no tokens.

    Adds:
        token_ids, n_tokens: The token ids, identical to SentencePiece's output, and their count.
        round_trip: Whether decoding the ids reproduces the text. False when normalization is
            lossy, for example on a literal U+2581, which SentencePiece uses to represent a space.
    """
    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    encoded = map_texts(
        partial(_encode_texts, transducer),
        schema,
        text_or_empty(),
        slice_bytes=_SLICE_BYTES,
    )
    return expand_struct(docs, encoded)


def decode(
    df: DataFrame, transducer: Transducer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids into a ``text`` column.

    A null array decodes to an empty string, control pieces are skipped, null or unknown ids decode
    to the unknown token, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        batches = (
            token_ids.slice(offset, _DECODE_BATCH_ROWS)
            for offset in range(0, len(token_ids) or 1, _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays([transducer.decode(batch) for batch in batches])

    return df.withColumn(
        "text", arrow_udf(decode_ids, "string")(col(ids_col).cast("array<long>"))
    )


def _encode_texts(transducer: Transducer, texts: pa.Array) -> pa.Array:
    token_ids = transducer.encode(texts)
    return make_struct_array(
        token_ids=token_ids,
        n_tokens=token_ids.value_lengths().cast(pa.int64()),
        round_trip=pc.equal(transducer.decode(token_ids), texts),
    )
