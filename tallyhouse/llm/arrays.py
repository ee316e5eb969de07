"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so this keeps the working set close to CPU cache size.
CHUNK_BYTES = 1 << 18
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(8)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indexes of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def build_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Return a table for ``bytes.translate`` that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(value in byte_set for value in range(256))


ALPHANUMERIC = build_byte_mask(
    value for value in range(256) if value >= 128 or chr(value).isalnum()
)


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at indexes ``bounds[i]`` to ``bounds[i + 1]``, exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts stored in one contiguous byte buffer, each terminated by a newline."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column. Nulls are treated as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        offsets = lengths_to_offsets(
            np.fromiter(map(len, values), np.int64, len(values)) + 1
        )
        return cls(b"\n".join([*values, b"\n" * 8]), offsets[:-1], offsets[1:] - 1)

    def octets(self) -> np.ndarray:
        """Return a strided view of the buffer with one little-endian uint64 starting at each byte offset."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def words(self, byte_mask: bytes) -> WordSpans:
        """Tokenize into maximal runs of the bytes in a :func:`build_byte_mask` mask, which must exclude newline."""
        starts, ends = find_true_runs(
            np.frombuffer(self.raw.translate(byte_mask), bool)
        )
        return WordSpans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        lengths = ends - starts
        block_counts = (lengths >> 3) + 1
        block_offsets = lengths_to_offsets(block_counts)
        byte_offsets = concat_ranges(0, block_counts) << 3
        blocks = self.octets()[np.repeat(starts, block_counts) + byte_offsets]
        blocks[block_offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths & 7]
        sums = np.add.reduceat(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN), block_offsets[:-1]
        )
        return sums + lengths.astype(np.uint64) * GOLDEN


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``pad_width`` zeros to each segment, and return the padded array and the new segment start offsets."""
    starts = offsets[:-1] + pad_width * np.arange(len(offsets) - 1)
    padded = np.zeros(len(values) + pad_width * len(starts), values.dtype)
    padded[concat_ranges(starts, np.diff(offsets))] = values
    return padded, starts


def slice_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of roughly ``max_bytes`` each. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*split_points, len(texts)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying :func:`slice_by_bytes` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], max_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by the integer column ``key_col`` so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure that groups are small.
    """
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key_col].to_numpy()
        offsets = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if offsets[-1]:
            yield combined[: offsets[-1]], offsets
        pending = combined[offsets[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]
