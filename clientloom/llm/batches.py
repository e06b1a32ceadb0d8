"""Helpers for converting between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``CHUNK_BYTES`` of text each, to bound memory usage.

    Texts are never split: a chunk ends with the text that reaches the size limit.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]
        # Workers are reused and would otherwise retain their peak memory in all later stages.
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
