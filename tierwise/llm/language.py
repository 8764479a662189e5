"""Compression-based language identification.

Each language has a zstandard raw-content dictionary made of sample text in that language. A text
compresses best with the dictionary that shares most of its words and syllables.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from tierwise.llm.batches import as_bytes, map_texts, make_struct_array
from tierwise.llm.columns import text_or_empty, expand_struct
from tierwise.llm.corpus import hash_sample_filter

UNDETERMINED = "und"

# Compress in blocks, or a long text would match its own earlier content instead of the dictionary.
_BLOCK_BYTES = 4096
# Texts scoring below this threshold are recompressed with a slower, more thorough match search.
_CONFIDENT_SCORE = 0.9
_NON_LETTER_BYTES = bytes(
    code for code in range(128) if not (chr(code).isalpha() or bytes([code]).isspace())
)


def train_dictionaries(
    docs: DataFrame,
    excerpts: int = 512,
    excerpt_chars: int = 256,
    max_languages: int = 500,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a dictionary for each value of ``lang`` from a bounded sample of its texts.

    Languages are ordered by descending document count. Rows with a null language or no letters are
    ignored, and duplicate texts are sampled at most once.

    Args:
        excerpts: Maximum number of texts sampled per language, each contributing one excerpt.
        excerpt_chars: Length of each excerpt, taken from a random offset in its text.
        max_languages: Raise an error above this many languages, as every task holds all
            dictionaries in memory.
    """
    labelled_docs = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = labelled_docs.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not lang_counts:
        return {}

    doc_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    text_hash = xxhash64(lit(seed), "text")
    num_offsets = greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = substring("text", pmod(F.hash(text_hash), num_offsets) + 1, excerpt_chars)
    sample = (
        labelled_docs.filter(
            hash_sample_filter(
                xxhash64(lit(seed), coalesce("doc_id", text_hash)), excerpts, doc_count
            )
        )
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= excerpts)
    )
    excerpts_by_lang = defaultdict(list)
    for row in sorted(sample.collect()):
        excerpts_by_lang[row.lang].append(row.excerpt)
    sorted_langs = [
        lang
        for lang, count in sorted(
            lang_counts, key=lambda row: (-row["count"], row.lang)
        )
    ]
    return {
        lang: b"".join(_normalise_texts(pa.array(excerpts_by_lang[lang], pa.string())))
        for lang in sorted_langs
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_score: float = 0.3
) -> DataFrame:
    """Identify each document's language from its full text. Only the ``text`` column is read.

    Adds:
        best_language: The language with the smallest compressed size; ties go to the first.
            It is ``und`` if the text is null or has no letters, or if ``dictionaries`` is empty.
        score: Confidence, from 0 (a tie) toward 1 (a wide margin over the runner-up); 0 for ``und``.
        rejected: Whether the score is below ``min_score``.
        language: ``best_language``, or ``und`` if the prediction was rejected.
    """
    prediction = map_texts(
        partial(_rank_languages, dict(dictionaries)),
        "best_language string, score double",
        text_or_empty(),
        slice_bytes=8 << 20,
    )
    rejected = col("score") < min_score
    language = when(rejected, UNDETERMINED).otherwise(col("best_language"))
    return expand_struct(docs, prediction).withColumns(
        {"rejected": rejected, "language": language}
    )


def _rank_languages(dictionaries: dict[str, bytes], texts: pa.Array) -> pa.Array:
    dict_contents = list(dictionaries.values())
    normalised = np.array(_normalise_texts(texts), object)
    best_index, score = _find_best_dictionary(
        dict_contents, normalised, zstandard.STRATEGY_DFAST
    )
    is_uncertain = score < _CONFIDENT_SCORE
    best_index[is_uncertain], score[is_uncertain] = _find_best_dictionary(
        dict_contents, normalised[is_uncertain], zstandard.STRATEGY_LAZY
    )

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = np.array([*dictionaries] or [UNDETERMINED], object)
    return make_struct_array(
        best_language=pa.array(
            np.where(has_letter, languages[best_index], UNDETERMINED), pa.string()
        ),
        score=np.where(has_letter, score, 0.0),
    )


def _find_best_dictionary(
    dict_contents: list[bytes], texts: np.ndarray, strategy: int
) -> tuple[np.ndarray, ...]:
    """Return, for each text, the index of the best-compressing dictionary and its score."""
    # With fewer than two languages, measure the margin against an empty dictionary.
    compressors = [
        _build_compressor(content, strategy)
        for content in dict_contents + [b""] * (2 - len(dict_contents))
    ]
    sizes = np.zeros((len(texts), len(compressors)))
    for row, text in enumerate(texts):
        blocks = [
            text[offset : offset + _BLOCK_BYTES]
            for offset in range(0, len(text), _BLOCK_BYTES)
        ]
        sizes[row] = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in compressors
        ]
    best_index = sizes[:, : len(dict_contents) or 1].argmin(axis=1)
    best_size = sizes[np.arange(len(texts)), best_index]
    runner_up_size = np.sort(sizes, axis=1)[:, 1]
    # Random variation between dictionaries grows with the square root of the compressed size.
    return best_index, 1 - np.exp((best_size - runner_up_size) / np.sqrt(best_size + 1))


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase, collapse whitespace and strip ASCII digits and punctuation (weak signals)."""
    word_lists = (
        text.translate(None, _NON_LETTER_BYTES).split()
        for text in as_bytes(pc.utf8_lower(texts))
    )
    return [b" %b " % b" ".join(words) for words in word_lists]


def _build_compressor(content: bytes, strategy: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=strategy,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=5,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
