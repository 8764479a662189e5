"""SentencePiece text normalisation, implemented as a cascade of finite-state transducers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.batches import (
    select_non_overlapping,
    lengths_to_offsets,
    pack_texts,
    expand_ranges,
    unpack_texts,
)
from tierwise.llm.piece_model import SPACE_SYMBOL, USER_DEFINED, SentencePieceModel

# Bit masks for the fields of a double-array trie unit in the SentencePiece file format.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9


@dataclass(frozen=True)
class CharacterMap:
    """Normalisation rules, such as NFKC, stored as a byte-level state machine.

    The transition at index ``state ^ byte`` exists if its label equals ``byte``.

    Attributes:
        labels, targets, is_final: Each transition's byte, next state and whether it ends a rule.
        outputs: Offset into ``replacements`` for each state reached by a final transition.
        replacements: Concatenated null-terminated replacement strings.
    """

    labels: np.ndarray
    targets: np.ndarray
    is_final: np.ndarray
    outputs: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> CharacterMap:
        """Parse a serialized character map: the trie size, the trie, then the replacements."""
        trie_size = int.from_bytes(content[:4], "little")
        units = np.frombuffer(content[4 : 4 + trie_size], "<u4")
        child_offsets = np.where(units & _IS_FAR, units >> 10 << 8, units >> 10)
        return cls(
            labels=units & _LABEL,
            targets=np.arange(len(units), dtype=np.uint32) ^ child_offsets,
            is_final=units & _IS_FINAL > 0,
            outputs=units & _VALUE,
            replacements=np.frombuffer(content[4 + trie_size :], np.uint8),
        )

    def apply(
        self, texts: pa.Array, verbatim: re.Pattern[bytes] | None = None
    ) -> pa.Array:
        """Rewrite each text from left to right, always applying the longest matching rule.

        A ``verbatim`` match is left unchanged and takes precedence over any rule that starts at the
        same position.
        """
        data, offsets = unpack_texts(texts)
        starts, ends, outputs = self._longest_matches(data, offsets)
        verbatim_spans = _find_overlapping_matches(verbatim, data, offsets)
        spans = np.hstack([verbatim_spans, [starts, ends]])
        order = np.argsort(spans[0], kind="stable")
        selected = (
            order[select_non_overlapping(*spans[:, order])] - verbatim_spans.shape[1]
        )
        selected = selected[selected >= 0]
        starts, match_lengths, outputs = (
            starts[selected],
            (ends - starts)[selected],
            outputs[selected],
        )

        terminators = np.flatnonzero(self.replacements == 0)
        replacement_lengths = (
            terminators[np.searchsorted(terminators, outputs)] - outputs
        )
        rewritten = np.insert(
            np.delete(data, expand_ranges(starts, match_lengths)),
            np.repeat(
                starts - lengths_to_offsets(match_lengths)[:-1], replacement_lengths
            ),
            self.replacements[expand_ranges(outputs, replacement_lengths)],
        )
        shifts = lengths_to_offsets(replacement_lengths - match_lengths)[
            np.searchsorted(starts, offsets)
        ]
        return pack_texts(rewritten, offsets + shifts).cast(pa.string())

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Traverse the trie from all bytes at once; return each longest (start, end, output)."""
        ends, outputs = np.zeros((2, len(data)), np.int32)
        start = pos = np.arange(len(data), dtype=np.int32)
        text_end = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        state = np.full(len(data), self.targets[0])
        while len(pos):
            transition = state ^ data[pos]
            has_transition = self.labels[transition] == data[pos]
            state, pos = self.targets[transition], pos + 1
            matched = np.flatnonzero(has_transition & self.is_final[transition])
            ends[start[matched]] = pos[matched]
            outputs[start[matched]] = self.outputs[state[matched]]
            active = np.flatnonzero(has_transition & (pos < text_end))
            start = start[active]
            pos = pos[active]
            text_end = text_end[active]
            state = state[active]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map, skipping user-defined pieces, then its whitespace rules."""

    character_map: CharacterMap | None
    verbatim: re.Pattern[bytes] | None
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def of(cls, model: SentencePieceModel) -> Normaliser:
        """Build the normaliser for a SentencePiece model."""
        character_map = (
            CharacterMap.parse(model.character_map) if model.character_map else None
        )
        pieces_longest_first = sorted(model.ids(USER_DEFINED), key=len, reverse=True)
        escaped_pieces = [
            re.escape(piece.replace(" ", SPACE_SYMBOL).encode())
            for piece in pieces_longest_first
        ]
        verbatim = re.compile(b"|".join(escaped_pieces)) if escaped_pieces else None
        return cls(character_map, verbatim, model.adds_prefix, model.trims_spaces)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for vocabulary lookup. Only originally empty texts skip the prefix."""
        is_empty = pc.equal(pc.binary_length(texts), 0)
        if self.character_map:
            texts = self.character_map.apply(texts, self.verbatim)
        if self.trims_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring_regex(texts, SPACE_SYMBOL, " ")
        if self.adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.ascii_rtrim(texts, " ") if self.trims_spaces else texts


def _find_overlapping_matches(
    pattern: re.Pattern | None, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array of starts and ends of all matches in each text, including overlaps."""
    spans = []
    for pos, end in pairwise(offsets.tolist() if pattern else ()):
        while match := pattern.search(data, pos, end):
            spans.append(match.span())
            pos = match.start() + 1
    return np.array(spans, np.int64).reshape(-1, 2).T
