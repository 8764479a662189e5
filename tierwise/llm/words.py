"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierwise.llm.batches import (
    lengths_to_offsets,
    pack_texts,
    expand_ranges,
    find_true_runs,
    unpack_texts,
)

IS_NON_SPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_SPACE_BYTE
    ) -> TokenizedTexts:
        """Split texts into maximal runs of the bytes for which ``is_word_byte`` is true."""
        data, offsets = unpack_texts(texts)
        starts, ends = find_true_runs(is_word_byte.take(data), offsets)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(padded, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def windows(self, n: int) -> np.ndarray:
        """Return the index of the first word of every n-gram that lies within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts() - n + 1, 0))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, so that codes are equal if and only if the words are."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = pack_texts(self.data, offsets).take(np.arange(0, 2 * len(self), 2))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) bytes of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8)) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * expand_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = self._read(
            self.starts[word_idx] + offsets, np.minimum(lengths[word_idx] - offsets, 8)
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.astype(np.uint64) * _GOLDEN_GAMMA)
        )
        return mix64(hashes)

    def window_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only valid at the indices from ``windows``."""
        hashes = self.hashes()
        count = max(len(self) - n + 1, 0)
        combined = hashes[:count].copy()
        for shift in range(1, n):
            combined *= _GOLDEN_GAMMA
            combined += hashes[shift : shift + count]
        return mix64(combined)

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[lengths]
