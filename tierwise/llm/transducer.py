"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

Three components are compiled from the model and composed with each input on the fly:

* The *normaliser* applies the model's character map, followed by its whitespace rules.
* The *lexicon* is a trie that consumes a piece's characters, emits its id and returns to the root.
  An out-of-vocabulary character takes a fallback arc, which emits its UTF-8 bytes.
* The *bigram constraints* (``junctions``) weight the transition from one piece to the next.

In a unigram model, an arc's weight is the piece's negative log probability and transitions cost
nothing. BPE scores are merge ranks, so summing them is meaningless. However, a sequence is the BPE
encoding of its text if and only if every adjacent pair is unchanged when encoded on its own
(Berglund and van der Merwe, 2023). All other transitions therefore get infinite weight, which makes
the shortest path the model's encoding.

A user-defined piece gets a small bonus in a unigram model. In a BPE model it is the only arc
spanning its characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from tierwise.llm.batches import (
    coverage_mask,
    select_non_overlapping,
    lengths_to_offsets,
    pack_texts,
    expand_ranges,
    find_true_runs,
    iter_slices,
    unpack_texts,
)
from tierwise.llm.normaliser import Normaliser
from tierwise.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)

_FALLBACK_PENALTY = 10.0
_USER_BONUS_PER_BYTE = 0.1
_UNKNOWN_SURFACE = " ⁇ "
_NO_MERGE_RANK = np.iinfo(np.int32).max
_SPACE_BYTE = ord(" ")
_LATTICE_BYTES = 256 << 10
# The search is vectorised across words, one character position per step, as long as a step has
# enough arcs to amortise the NumPy call overhead.
_MIN_ARCS_PER_STEP = 24


@dataclass(frozen=True)
class PairHashTable:
    """A linear-probing hash table from pairs of small integers to integers, with batch lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[tuple[int, int], int], missing: int) -> PairHashTable:
        capacity = 4 << len(entries).bit_length()
        table = cls(
            np.full(capacity, -1, np.int64), np.full(capacity, missing, np.int32)
        )
        keys = np.array([first << 32 | second for first, second in entries], np.int64)
        for key, slot, value in zip(
            keys, table._slots(keys).tolist(), entries.values()
        ):
            while table.keys[slot] >= 0:
                slot += 1
            table.keys[slot], table.values[slot] = key, value
        return table

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self.values[slots]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Hash keys to signed slots. Negative slots wrap around, so probing stays in bounds."""
        return keys * 0x5851F42D4C957F2D >> 65 - len(self.keys).bit_length()


@dataclass(frozen=True)
class BpeBigramConstraints:
    """Constraints on which pieces of a BPE model can be adjacent.

    Attributes:
        merges: Maps a pair of symbols to the rank of the piece they merge into.
        history: Offset of each piece's merge steps in the arrays below. For each step of building
            the piece from its characters, they hold the next merge's rank and the first and last
            symbols.
    """

    merges: PairHashTable
    history: np.ndarray
    next_rank: np.ndarray
    first_symbol: np.ndarray
    last_symbol: np.ndarray

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges; return infinity if a cross-boundary merge applies, else 0."""
        encoded = pa.array(
            prev_ids.astype(np.int64) << 32 | next_ids
        ).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        left = self.history[pairs >> 32]
        right = self.history[pairs & 0xFFFFFFFF]
        weights = np.zeros(len(pairs))
        pair_idx = np.arange(len(pairs))
        while len(pair_idx):
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            cross_rank = self.merges.get(
                self.last_symbol[left], self.first_symbol[right]
            )
            is_invalid = (cross_rank < left_rank) & (cross_rank <= right_rank)
            weights[pair_idx[is_invalid]] = inf
            active = np.flatnonzero(
                ~is_invalid & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            )
            is_left = (left_rank <= right_rank)[active]
            pair_idx = pair_idx[active]
            left = left[active] + is_left
            right = right[active] + ~is_left
        return weights[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Transducer:
    """A compiled SentencePiece tokenizer. Its size depends only on the vocabulary.

    Attributes:
        trie, outputs: The lexicon's state transitions, and the piece id emitted in each state.
        weights: Arc weight of each piece. The ``unknown`` entry is the fallback arc's weight.
        is_forced: Whether each piece must be taken when matched in a left-to-right scan.
        byte_ids: Piece id of each byte, or empty if the fallback emits ``unknown``.
        splits_words: Whether text can be split into words first, because every path returns to the
            root before a word's leading space.
        surfaces: Decoded bytes of each piece.
    """

    normaliser: Normaliser
    trie: PairHashTable
    outputs: np.ndarray
    weights: np.ndarray
    is_forced: np.ndarray
    junctions: BpeBigramConstraints | None
    unknown: int
    byte_ids: np.ndarray
    splits_words: bool
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids on each text's shortest path. Repeated words are encoded once."""
        data, offsets = unpack_texts(self.normaliser.apply(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE) & self.splits_words
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_texts(data, word_offsets).dictionary_encode()
        batches = (
            words.dictionary[part]
            for part in iter_slices(words.dictionary, _LATTICE_BYTES)
        )
        word_piece_ids, piece_counts = map(
            np.concatenate, zip(*map(self._encode_words, batches))
        )
        word_idx = words.indices.to_numpy()
        lengths = piece_counts[word_idx]
        id_offsets = lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]
        ids = word_piece_ids[
            expand_ranges(lengths_to_offsets(piece_counts)[word_idx], lengths)
        ]
        if not len(self.byte_ids):
            # Without byte fallback, collapse each run of unknown characters into a single id.
            keep_mask = ids != self.unknown
            keep_mask[find_true_runs(~keep_mask, id_offsets)[0]] = True
            ids = ids[keep_mask]
            id_offsets = lengths_to_offsets(keep_mask)[id_offsets]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode piece ids to text. Out-of-vocabulary ids are treated as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        data, piece_offsets = unpack_texts(self.surfaces.take(flat_ids))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_ids = np.append(flat_ids, self.unknown)[
            np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        ]
        has_prefix = ~np.isin(first_ids, self.byte_ids) & self.normaliser.adds_prefix
        raw = zip(pack_texts(data, offsets).to_pylist(), has_prefix.tolist())
        texts = [
            text.removeprefix(b" " * prefix).decode(errors="replace")
            for text, prefix in raw
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and the number of ids per word."""
        data, offsets = unpack_texts(words)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        bounds = np.searchsorted(char_offsets, offsets)
        arcs = self._through_forced(*self._lattice(chars, bounds))
        starts, pieces = self._shortest_paths(*arcs, bounds)

        piece_offsets = char_offsets[np.append(starts, len(chars))]
        is_fallback = (pieces == self.unknown) & (len(self.byte_ids) > 0)
        lengths = np.where(is_fallback, np.diff(piece_offsets), 1)
        ids = np.repeat(pieces, lengths)
        fallback_bytes = data[
            expand_ranges(piece_offsets[:-1][is_fallback], lengths[is_fallback])
        ]
        ids[np.repeat(is_fallback, lengths)] = self.byte_ids[fallback_bytes]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(starts, bounds)]
        )

    def _lattice(self, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compose the lexicon with the words and return the start, end and piece of every arc."""
        word_end = np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))
        start = np.arange(len(chars), dtype=np.int32)
        state = self.trie.get(np.zeros_like(start), chars)
        char_piece = self.outputs[state]
        arcs = [(start, start + 1, np.where(char_piece < 0, self.unknown, char_piece))]
        length = 1
        while len(active := np.flatnonzero((state > 0) & (start + length < word_end))):
            start, word_end = start[active], word_end[active]
            state = self.trie.get(state[active], chars[start + length])
            length, piece = length + 1, self.outputs[state]
            matched = np.flatnonzero(piece >= 0)
            arcs.append((start[matched], start[matched] + length, piece[matched]))
        return tuple(np.concatenate(column) for column in zip(*arcs))

    def _through_forced(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep the leftmost-longest arcs of forced pieces and drop all arcs that overlap them."""
        forced = np.flatnonzero(self.is_forced[piece])
        if not len(forced):
            return start, end, piece
        forced = forced[np.lexsort((-end[forced], start[forced]))]
        forced = forced[select_non_overlapping(start[forced], end[forced])]
        coverage_cumsum = lengths_to_offsets(
            coverage_mask(start[forced], end[forced], end.max())
        )
        keep_mask = coverage_cumsum[start] == coverage_cumsum[end]
        keep_mask[forced] = True
        return start[keep_mask], end[keep_mask], piece[keep_mask]

    def _shortest_paths(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece of each arc on every word's shortest path (Viterbi search).

        Arcs are relaxed left to right. Keeping one best predecessor per position is exact, because
        transitions either cost nothing or leave each prefix a single path of finite weight.
        """
        n_chars = int(bounds[-1])
        depth = (np.arange(n_chars) - np.repeat(bounds[:-1], np.diff(bounds)))[start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        start, end, piece, arcs_per_step = (
            start[order],
            end[order],
            piece[order],
            np.bincount(depth),
        )
        distance = np.full(n_chars + 1, inf)
        prev_pos = np.zeros(n_chars + 1, np.int32)
        prev_piece = np.zeros(n_chars + 1, np.int32)

        n_vectorised_steps = 1 + int(
            np.argmax(np.append(arcs_per_step[1:], 0) < _MIN_ARCS_PER_STEP)
        )
        step_offsets = lengths_to_offsets(arcs_per_step[:n_vectorised_steps])
        for low, high in pairwise(step_offsets):
            source = start[low:high]
            target = end[low:high]
            label = piece[low:high]
            cost = self.weights[label]
            if low:
                cost += distance[source] + self._junction_weights(
                    prev_piece[source], label
                )
            improved = np.flatnonzero(cost < distance[target])
            target = target[improved]
            distance[target], prev_pos[target] = cost[improved], source[improved]
            prev_piece[target] = label[improved]
        remaining_arcs = (column[step_offsets[-1] :] for column in (start, end, piece))
        self._relax_in_turn(
            *map(memoryview, (*remaining_arcs, distance, prev_pos, prev_piece))
        )

        is_end = np.zeros(n_chars + 1, bool)
        pos, word_start = bounds[1:], bounds[:-1]
        while len(pos):
            is_end[pos] = True
            pos = prev_pos[pos]
            pos, word_start = pos[pos > word_start], word_start[pos > word_start]
        return prev_pos[is_end], prev_piece[is_end]

    def _relax_in_turn(self, start, end, piece, distance, prev_pos, prev_piece) -> None:
        """Sequentially relax the remaining arcs, which are the tails of the few longest words."""
        weight_cache = {}
        for source, target, label in zip(start, end, piece):
            bigram = prev_piece[source], label
            if bigram not in weight_cache:
                transition_weight = self._junction_weights(*np.array(bigram)[:, None])
                weight_cache[bigram] = float(self.weights[label] + transition_weight[0])
            if (cost := distance[source] + weight_cache[bigram]) < distance[target]:
                distance[target], prev_pos[target], prev_piece[target] = (
                    cost,
                    source,
                    label,
                )

    def _junction_weights(
        self, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> np.ndarray:
        return (
            self.junctions.weights(prev_ids, next_ids)
            if self.junctions
            else np.zeros(len(next_ids))
        )


def compile_transducer(model: SentencePieceModel) -> Transducer:
    """Compile the normaliser, the lexicon with its fallback and, for BPE, the bigram constraints."""
    entries = list(zip(model.pieces, model.types))
    normal = model.ids(NORMAL)
    user_defined = model.ids(USER_DEFINED)
    ids = normal | user_defined
    unknown = model.types.index(UNKNOWN)

    arcs, final_states = {}, {}
    for piece, piece_id in ids.items():
        state = 0
        for char in piece:
            state = arcs.setdefault((state, ord(char)), len(arcs) + 1)
        final_states[state] = piece_id
    outputs = np.full(len(arcs) + 1, -1, np.int32)
    outputs[list(final_states)] = list(final_states.values())

    weights = np.ones(len(entries)) if model.is_bpe else -np.array(model.scores, float)
    weights[unknown] = weights[list(normal.values())].max(initial=0) + _FALLBACK_PENALTY
    for piece, piece_id in user_defined.items():
        weights[piece_id] = _USER_BONUS_PER_BYTE * (
            1 - len(piece.replace(" ", SPACE_SYMBOL).encode())
        )
    byte_to_id = {
        int(piece[1:-1], 16): piece_id for piece, piece_id in model.ids(BYTE).items()
    }
    return Transducer(
        normaliser=Normaliser.of(model),
        trie=PairHashTable.of(arcs, missing=0),
        outputs=outputs,
        weights=weights,
        is_forced=np.equal(model.types, USER_DEFINED) & model.is_bpe,
        junctions=_compile_bigram_constraints(model, normal) if model.is_bpe else None,
        unknown=unknown,
        byte_ids=np.array(
            [byte_to_id[byte] for byte in range(256)] if byte_to_id else [], np.int32
        ),
        splits_words=not any(" " in piece.lstrip(" ") for piece in ids),
        surfaces=pa.array(
            [_get_surface_bytes(*entry) for entry in entries], pa.large_binary()
        ),
    )


def _compile_bigram_constraints(
    model: SentencePieceModel, ids: dict[str, int]
) -> BpeBigramConstraints:
    """Record the merge steps that build each piece: highest score first, leftmost on ties."""
    ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
    rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in ids.items()}
    merges = {
        (ids[piece[:split]], ids[piece[split:]]): rank_by_piece[piece]
        for piece in ids
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    }
    # Step 0 is a sentinel shared by all pieces that are not of type NORMAL, which never merge.
    sentinel = model.types.index(UNKNOWN)
    history = np.zeros(len(model.pieces), np.int64)
    steps = [(_NO_MERGE_RANK, sentinel, sentinel)]
    for piece, piece_id in ids.items():
        history[piece_id], symbols = len(steps), list(piece)
        while True:
            pair_ranks = [
                rank_by_piece.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(symbols)
            ]
            best_rank = min(pair_ranks, default=_NO_MERGE_RANK)
            if (pair_ranks and best_rank == _NO_MERGE_RANK) or not all(
                symbol in ids for symbol in symbols
            ):
                raise ValueError(f"merging never gives the piece {piece!r}")
            steps.append((best_rank, ids[symbols[0]], ids[symbols[-1]]))
            if not pair_ranks:
                break
            pos = pair_ranks.index(best_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return BpeBigramConstraints(
        PairHashTable.of(merges, _NO_MERGE_RANK),
        history,
        *np.array(steps, np.int32).T.copy(),
    )


def _get_surface_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {CONTROL: "", UNKNOWN: _UNKNOWN_SURFACE}.get(piece_type, piece).encode()
