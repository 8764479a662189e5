"""Removing repeated passages, located with sharded Aho-Corasick automata.

A word goes if it lies in a window of consecutive words that also starts earlier in the corpus.

One automaton cannot hold the recurring passages of a large corpus, and reading the corpus once per
shard would be quadratic. So text is routed to the only shard that can match it:

1. Every window has an *anchor*, the least hash of the shorter phrases in it. Equal windows have
   equal anchors. Each document is cut into *stretches* of windows with one anchor.
2. A stretch whose anchor occurs nowhere else cannot hold a repeat. All others go to the shard of
   their anchor.
3. A shard confirms its recurring passages by their text, compiles them into an automaton and
   streams its stretches through it. Every occurrence of a passage but the first is a repeat.
4. A crowded anchor is dealt over many shards. Each passes on only the windows that came first
   there, and these meet in a further, much smaller pass.

Hashes only decide where text is compared, so a collision costs time and never changes a result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tierwise.functions.names import evaluate_once, unique_column_name
from tierwise.llm.batches import (
    coverage_mask,
    map_texts,
    lengths_to_offsets,
    pack_texts,
    expand_ranges,
    find_true_runs,
    iter_slices,
    make_struct_array,
    unpack_texts,
)
from tierwise.llm.columns import WORD_PATTERN, text_or_empty, expand_struct
from tierwise.llm.corpus import (
    DOC_KEY,
    join_annotations,
    select_keyed_docs,
    materialize_with_cleanup,
)
from tierwise.llm.words import TokenizedTexts
from tierwise.operators.joins import join_dimension
from tierwise.sources.scratch import materialize

_SPAN_SCHEMA = "doc_id long, variant int, start int, n_words int"
_MAX_WINDOWS_PER_CHUNK = 64
_SHARD_BYTES = 128 << 10


@dataclass(frozen=True)
class PassageDedupConfig:
    """Window size and sharding settings for passage deduplication.

    Attributes:
        words: Window size in words.
        anchor_words: Size of the n-grams that anchors are chosen from. Longer n-grams repeat less
            often by chance but produce more chunks. Does not affect the result.
        shard_stretches: Number of chunks per anchor above which the anchor is salted across
            multiple shards. Does not affect the result.
    """

    words: int = 20
    anchor_words: int = 8
    shard_stretches: int = 1_000

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.words or self.shard_stretches < 2:
            raise ValueError(
                "anchors must fit in a window, and a shard must take two stretches"
            )


def remove_repeats(
    docs: DataFrame, windows: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace and compared without normalization. Null texts have no words. Duplicate rows do not
    count as repeats of each other, and rows with a null id neither lose words nor cause removals.

    Adds:
        n_words, n_removed: The original word count and the number of words removed.
        removed_spans: Maximal runs of removed words, as zero-based word indices, end exclusive.
        kept_text: The text without the removed words and their trailing whitespace.
    """
    spark, texts = docs.sparkSession, select_keyed_docs(docs)
    texts = texts.withColumn("text", make_valid_utf8("text"))
    candidates_df = materialize_with_cleanup(
        spark, lambda: _find_candidate_chunks(texts, windows)
    )
    duplicates_df = materialize_with_cleanup(
        spark,
        lambda: _find_duplicate_spans(_with_chunk_text(candidates_df, texts), windows),
    )
    repeats_col = unique_column_name("repeats", docs)
    deduplicated = map_texts(
        _remove_spans,
        "n_words long, n_removed long, removed_spans array<struct<start long, end long>>,"
        "kept_text string",
        text_or_empty(),
        col(repeats_col)["spans"],
    )
    return expand_struct(
        join_annotations(docs, duplicates_df, repeats_col), deduplicated
    ).drop(repeats_col)


def _find_candidate_chunks(texts: DataFrame, windows: PassageDedupConfig) -> DataFrame:
    """Collect, per document, the locations of chunks whose anchor occurs more than once."""
    schema = f"{_SPAN_SCHEMA}, anchor long, sightings int"
    chunks_df = materialize(
        texts.mapInArrow(partial(_split_into_chunks, windows), schema)
    )
    location = struct("start", "n_words", "anchor", "shards")
    candidates_df = _filter_duplicate_anchors(chunks_df, windows)
    return candidates_df.groupBy(*DOC_KEY).agg(collect_set(location).alias("places"))


def _filter_duplicate_anchors(
    chunks_df: DataFrame, windows: PassageDedupConfig
) -> DataFrame:
    """Keep chunks whose anchor occurs more than once, and add each anchor's shard count."""
    anchor_counts_df = chunks_df.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    n_shards = ceil(col("sightings") / windows.shard_stretches).alias("shards")
    duplicate_anchors_df = materialize(
        anchor_counts_df.filter("sightings > 1").select("anchor", n_shards)
    )
    return join_dimension(
        chunks_df.drop("sightings"), duplicate_anchors_df, ["anchor"], "inner"
    )


def _with_chunk_text(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per candidate chunk, with its words joined by single spaces."""

    def add_text(words, location):
        chunk_words = F.slice(words, location["start"] + 1, location["n_words"])
        return location.withField("text", array_join(chunk_words, " "))

    chunks = evaluate_once(
        regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lambda words: transform("places", lambda location: add_text(words, location)),
    )
    return texts.join(candidates_df, list(DOC_KEY)).select(*DOC_KEY, inline(chunks))


def _find_duplicate_spans(
    chunks_df: DataFrame, windows: PassageDedupConfig
) -> DataFrame:
    """Collect, per document, the word spans that duplicate earlier text."""
    duplicate_dfs = []
    while True:
        salt = pmod(xxhash64(*DOC_KEY, "start"), col("shards"))
        results_df = materialize(
            chunks_df.withColumn("anchor", xxhash64("anchor", salt))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_duplicates_in_shards, windows.words),
                f"{_SPAN_SCHEMA}, text string",
            )
        )
        duplicate_dfs.append(results_df.filter("text is null"))
        unresolved_df = results_df.filter("text is not null")
        if unresolved_df.isEmpty():
            spans = collect_set(struct("start", "n_words")).alias("spans")
            return reduce(DataFrame.union, duplicate_dfs).groupBy(*DOC_KEY).agg(spans)
        anchor_columns = {
            "anchor": xxhash64(lit(len(duplicate_dfs)), "text"),
            "sightings": lit(1),
        }
        chunks_df = _filter_duplicate_anchors(
            materialize(unresolved_df.distinct().withColumns(anchor_columns)), windows
        )


def _split_into_chunks(
    windows: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = TokenizedTexts.of(docs["text"])
        starts = words.windows(windows.words)
        if not len(starts):
            continue
        ngram_hashes = words.window_hashes(windows.anchor_words)
        anchor_positions = _sliding_argmin(
            ngram_hashes, windows.words - windows.anchor_words + 1
        )[starts]
        anchors = ngram_hashes[anchor_positions]
        doc_indices = words.owners()[starts]

        is_run_start = np.append(
            True, (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1])
        )
        window_indices = np.arange(len(starts))
        run_offsets = window_indices - np.maximum.accumulate(
            window_indices * is_run_start
        )
        first_window = np.flatnonzero(run_offsets % _MAX_WINDOWS_PER_CHUNK == 0)
        last_window = np.append(first_window[1:], len(starts)) - 1
        yield _build_span_batch(
            docs,
            doc_indices[first_window],
            start=starts[first_window] - words.bounds[doc_indices[first_window]],
            n_words=last_window - first_window + windows.words,
            anchor=anchors[first_window].view(np.int64),
            # Count the anchor twice if its position changes, since the chunk may repeat itself.
            sightings=np.int32(1)
            + (anchor_positions[first_window] != anchor_positions[last_window]),
        )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's minimum hash by upper 32 bits, taking the first on ties."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minima = packed[: len(hashes) - window_size + 1].copy()
    for shift in range(1, window_size):
        np.minimum(minima, packed[shift : shift + len(minima)], out=minima)
    return minima.astype(np.uint32).astype(np.int64)


def _build_span_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, start, n_words, **extra_columns
) -> pa.RecordBatch:
    key_columns = {name: batch[name].take(row_indices) for name in DOC_KEY}
    span_columns = {
        "start": start.astype(np.int32),
        "n_words": n_words.astype(np.int32),
    }
    return pa.record_batch(key_columns | span_columns | extra_columns)


def _find_duplicates_in_shards(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null text, and windows that need another pass with their text."""
    for shard in _rebatch_by_anchor(batches):
        space, empty = (pa.scalar(value, shard["text"].type) for value in (" ", ""))
        words = TokenizedTexts.of(
            pc.binary_join_element_wise(space, shard["text"], space, empty)
        )
        # Latin-1 decodes one character per byte, so the automaton reports byte offsets.
        shard_text = words.data.tobytes().decode("latin-1")
        passages = _find_repeated_passages(words, shard_text, size)
        passage_ids, first_word, n_words = _find_occurrences(
            passages, words, shard_text
        )

        chunk_indices = words.owners()
        shifts = shard["start"].to_numpy() - words.bounds[:-1]
        doc_positions = np.arange(len(words)) + shifts[chunk_indices]
        doc_keys = [
            shard[name].to_numpy()[chunk_indices[first_word]] for name in DOC_KEY
        ]
        is_duplicate = _is_repeat_occurrence(
            passage_ids, np.stack([*doc_keys, doc_positions[first_word]])
        )
        duplicate_starts = first_word[is_duplicate]
        n_words = n_words[is_duplicate]
        null_text = pa.nulls(len(duplicate_starts), pa.string())
        yield _build_span_batch(
            shard,
            chunk_indices[duplicate_starts],
            doc_positions[duplicate_starts],
            n_words,
            text=null_text,
        )

        is_salted = shard["shards"].to_numpy() > 1
        if is_salted.any():
            starts = words.windows(size)
            is_duplicate_window = coverage_mask(
                duplicate_starts, duplicate_starts + n_words - size + 1, len(words)
            )
            starts = starts[
                is_salted[chunk_indices[starts]] & ~is_duplicate_window[starts]
            ]
            padded_windows = _extract_padded_passages(
                words, shard_text, starts, starts + size
            )
            text = pa.array(
                [window[1:-1].encode("latin-1") for window in padded_windows],
                pa.string(),
            )
            sizes = np.full(len(starts), size)
            yield _build_span_batch(
                shard, chunk_indices[starts], doc_positions[starts], sizes, text=text
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted chunks into small batches without splitting an anchor across batches."""
    buffered = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SHARD_BYTES):
            rows = batch[row_slice]
            anchors = rows["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            if last_anchor_start or (
                buffered and buffered[-1]["anchor"][-1].as_py() != anchors[0]
            ):
                yield pa.concat_batches([*buffered, rows[:last_anchor_start]])
                buffered = []
            buffered.append(rows[last_anchor_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_repeated_passages(
    words: TokenizedTexts, shard_text: str, size: int
) -> list[str]:
    """Return passages such that every repeated window occurs only as part of one of them."""
    starts = words.windows(size)
    hashes = words.window_hashes(size)[starts]
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)

    # Merge a window with the next one if the two always occur together.
    next_ids = np.append(
        np.where(np.diff(words.owners()[starts]) == 0, hash_ids[1:], -1), -1
    )
    successors = np.empty_like(counts)
    successors[hash_ids] = next_ids
    is_merged = (successors >= 0) & (counts[successors] == counts)
    is_merged[hash_ids[next_ids != successors[hash_ids]]] = False
    run_starts, run_ends = find_true_runs(
        counts[hash_ids] > 1, np.flatnonzero(~is_merged[hash_ids]) + 1
    )

    candidates_by_hash = defaultdict(set)
    candidates = _extract_padded_passages(
        words, shard_text, starts[run_starts], starts[run_ends - 1] + size
    )
    for hash_id, candidate in zip(hash_ids[run_starts].tolist(), candidates):
        candidates_by_hash[hash_id].add(candidate)
    passages = set()
    for bucket in candidates_by_hash.values():
        is_collision_free = len(bucket) == 1
        passages.update(
            bucket if is_collision_free else _split_into_windows(bucket, size)
        )
    return list(passages)


def _split_into_windows(passages: set[str], size: int) -> Iterator[str]:
    """Yield the individual windows of passages whose hashes collided."""
    for passage in passages:
        words = passage[1:-1].split(" ")
        for start in range(len(words) - size + 1):
            yield f" {' '.join(words[start : start + size])} "


def _extract_padded_passages(
    words: TokenizedTexts, shard_text: str, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    """Extract word ranges with a space on each side, so that they match only whole words."""
    byte_ranges = zip(
        (words.starts[starts] - 1).tolist(), (words.ends[ends - 1] + 1).tolist()
    )
    return [shard_text[start:end] for start, end in byte_ranges]


def _find_occurrences(
    passages: list[str], words: TokenizedTexts, shard_text: str
) -> np.ndarray:
    """Return the passage id, first word index and word count of every match in ``shard_text``."""
    if not passages:
        return np.empty((3, 0), np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    matches = np.fromiter(chain.from_iterable(automaton.iter(shard_text)), np.int64)
    last_byte = matches[::2]
    passage_id = matches[1::2]
    n_words = np.array([passage.count(" ") - 1 for passage in passages])[passage_id]
    return np.stack(
        [passage_id, np.searchsorted(words.starts, last_byte) - n_words, n_words]
    )


def _is_repeat_occurrence(passage_ids: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """Flag occurrences after the first of each passage. ``locations`` has a column per occurrence."""
    order = np.lexsort([*locations[::-1], passage_ids])
    earliest = order[np.searchsorted(passage_ids[order], passage_ids)]
    return (locations != locations[:, earliest]).any(axis=0)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, (data, offsets) = TokenizedTexts.of(texts), unpack_texts(texts)
    start, n_words = (field.to_numpy() for field in spans.flatten().flatten())
    start = start + np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = coverage_mask(start, start + n_words, len(words))

    run_starts, run_ends = find_true_runs(is_removed, words.bounds)
    span_offsets = np.searchsorted(run_starts, words.bounds)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    byte_starts = words.starts[run_starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(data))[run_ends], offsets[doc_indices + 1]
        )
        - byte_starts
    )
    kept_texts = pack_texts(
        np.delete(data, expand_ranges(byte_starts, byte_lengths)),
        offsets - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    merged_spans = make_struct_array(
        start=run_starts - words.bounds[doc_indices],
        end=run_ends - words.bounds[doc_indices],
    )
    return make_struct_array(
        n_words=words.counts(),
        n_removed=words.sums(is_removed),
        removed_spans=pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), merged_spans
        ),
        kept_text=kept_texts.cast(pa.string()),
    )
