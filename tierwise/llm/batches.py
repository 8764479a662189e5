"""Running array code over texts inside tasks, in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 1 << 20


def map_texts(
    compute: Callable[..., pa.Array],
    returns: str,
    text: Column,
    *others: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that ``compute`` makes of Arrow arrays of whole texts and any other columns.

    Only these columns go to Python. Working memory follows ``slice_bytes`` or the longest text,
    whatever the size of Spark's batches. Bytes that are not UTF-8 arrive as U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for part in iter_slices(arrays[0], slice_bytes):
                yield compute(*(array[part] for array in arrays))
            pa.default_memory_pool().release_unused()

    apply.__name__ = getattr(compute, "func", compute).__name__
    return arrow_udf(apply, returns)(make_valid_utf8(text), *others)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into runs of whole texts with about ``slice_bytes`` in each."""
    filled = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    cuts = np.flatnonzero(np.diff(filled)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings that lie between the offsets; the reverse of ``unpack``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Each text in UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def make_struct_array(**fields) -> pa.StructArray:
    """A struct array of equally long Arrow or numpy arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the half-open runs, which may overlap."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which runs, sorted by start, a reader from the left takes. Only overlaps are visited."""
    is_taken, reached = np.ones(len(starts), bool), 0
    for run in np.flatnonzero(np.maximum.accumulate(ends)[:-1] > starts[1:]) + 1:
        if is_taken[run - 1]:
            reached = ends[run - 1]
        is_taken[run] = starts[run] >= reached
    return is_taken


def find_true_runs(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values that cross none of the offsets."""
    continues = np.zeros(len(inside) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(inside & ~continues[:-1]),
        np.flatnonzero(inside & ~continues[1:]) + 1,
    )
