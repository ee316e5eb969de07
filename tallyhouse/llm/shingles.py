"""Word shingle sets and all-pairs Jaccard comparison for small groups of them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN,
    TextBuffer,
    lengths_to_offsets,
    build_byte_mask,
    mix64,
    concat_ranges,
    pad_segments,
)

NON_WHITESPACE = build_byte_mask(set(range(256)) - set(b" \t\n\v\f\r"))
MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes stored in one flat array. Set ``i`` is ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the set of distinct ``shingle_size``-word shingles for each text.

        A text with fewer words yields one shingle containing all of them. Words are split on ASCII whitespace, and
        only ASCII letters are lowercased.
        """
        texts = TextBuffer.of(pc.ascii_lower(column))
        words = texts.words(NON_WHITESPACE)
        padded_hashes, starts = pad_segments(
            texts.hashes(words.starts, words.ends), words.bounds, shingle_size
        )
        rolling_hashes = padded_hashes[:-shingle_size].copy()
        for offset in range(1, shingle_size):
            rolling_hashes = (
                rolling_hashes * GOLDEN + padded_hashes[offset : offset - shingle_size]
            )
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts, n_shingles)])
        bounds = lengths_to_offsets(n_shingles)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[bounds[:-1][n_shingles > 0]] = True
        return cls(hashes[is_distinct], lengths_to_offsets(is_distinct)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at ``indices``, in that order."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle ``values`` to one value per set. Empty sets get 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(self.bounds) - 1, values.dtype)
        result[non_empty] = ufunc.reduceat(values, self.bounds[:-1][non_empty])
        return result

    def similar(self, threshold_percent: int) -> np.ndarray:
        """Return a boolean matrix of the pairs with Jaccard similarity >= ``threshold_percent``. No set may be empty."""
        sizes, order = self.sizes, np.argsort(self.hashes)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
        hashes = self.hashes[order]
        is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1
        # Intersection sizes are M @ M.T for a 0/1 matrix M with one column per shared shingle, computed in blocks.
        n_columns = int(columns.max(initial=-1)) + 1
        block_size = max(1, MAX_MATRIX_CELLS // len(sizes))
        intersections = np.zeros((len(sizes), len(sizes)), np.int64)
        for block_start in range(0, n_columns, block_size):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_size])
            )
            matrix = np.zeros(
                (len(sizes), min(block_size, n_columns - block_start)), np.float32
            )
            matrix[set_ids[block], columns[block] - block_start] = 1
            intersections += (matrix @ matrix.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return 100 * intersections >= threshold_percent * (
            sizes[:, None] + sizes - intersections
        )
