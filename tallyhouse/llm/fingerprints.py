"""Document fingerprints based on closed syncmers.

From Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in biological sequences" (2021).
A k-mer is an *anchor* if its minimum-hash s-mer is its first or last. This depends only on the k-mer, so a passage has
the same anchors at any position, and an edit removes only the anchors it overlaps. Any k - s consecutive k-mers contain
an anchor, and on average one in every (k - s + 1) / 2 k-mers is an anchor.

A fingerprint is the Base64-encoded sequence of a text's anchors, each a 32-bit hash and the gap from the previous one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    GOLDEN,
    MIX_FIRST,
    TextBuffer,
    chunk_batches,
    mix64,
    slice_by_bytes,
    sliding_min,
)

ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
MATCH_TYPE = "likeness double, passages array<struct<start: long, other_start: long, length: long>>"


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmers over UTF-8 text, with k-mers of ``k`` bytes and s-mers of ``s`` bytes."""

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not (1 <= self.s <= 8 and 0 < self.k - self.s < 256):
            raise ValueError(
                "s must be between 1 and 8, and k between s + 1 and s + 255."
            )

    def anchors(self, column: pa.Array) -> list[np.ndarray]:
        """Return the anchors of each text. A text that is null or too short to have any is hashed as a single anchor."""
        texts = TextBuffer.of(column)
        last_smer_offset = self.k - self.s
        smer_hashes = (
            (texts.octets() << 8 * (8 - self.s) >> 8 * (8 - self.s) ^ GOLDEN)
            * MIX_FIRST
            >> 32
        ).astype(np.uint32)
        min_hashes = sliding_min(smer_hashes, last_smer_offset + 1)
        starts = np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[last_smer_offset:] == min_hashes)
        )
        starts = starts[starts + self.k <= texts.ends[texts.rows_at(starts)]]
        has_no_anchors = np.bincount(texts.rows_at(starts), minlength=len(column)) == 0
        starts = np.sort(np.append(starts, texts.starts[has_no_anchors]))
        rows = texts.rows_at(starts)
        anchors = np.empty(len(starts), ANCHOR_DTYPE)
        anchors["hash"] = (
            mix64(
                texts.hashes(
                    starts,
                    np.where(has_no_anchors[rows], texts.ends[rows], starts + self.k),
                )
            )
            >> 32
        )
        anchors["gap"] = starts - np.maximum(
            np.append(0, starts[:-1]), texts.starts[rows]
        )
        return [
            anchors[start:end]
            for start, end in pairwise(
                np.searchsorted(rows, np.arange(len(column) + 1))
            )
        ]


def fingerprint_texts(
    df: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    against: Sequence[str] = (),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return ``keep_cols`` and the ``fingerprint`` of each row's full ``text``.

    Each text column ``name`` in ``against`` is fingerprinted in the same pass, adding ``name_fingerprint`` and
    ``near_name``, its similarity to ``text`` (see :func:`likeness`). A null text is treated as empty, and equal texts
    have equal fingerprints. Rows are processed independently, so null and duplicate IDs pass through.
    """
    schema = StructType(list(df.select(*keep_cols).schema)).add("fingerprint", "string")
    for name in against:
        schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    output_cols = schema.names

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            text_anchors = syncmers.anchors(chunk["text"])
            columns = [*chunk.select(keep_cols).columns, _encode_anchors(text_anchors)]
            for name in against:
                other_anchors = [
                    anchors
                    for row_slice in slice_by_bytes(chunk[name])
                    for anchors in syncmers.anchors(chunk[name][row_slice])
                ]
                columns += [
                    _encode_anchors(other_anchors),
                    pa.array(map(likeness, text_anchors, other_anchors), pa.float64()),
                ]
            yield pa.record_batch(columns, output_cols)

    return df.select(*dict.fromkeys([*keep_cols, "text", *against])).mapInArrow(
        fingerprint_partition, schema
    )


def match_fingerprints(
    fingerprint: Column, other: Column, syncmers: Syncmers = Syncmers()
) -> Column:
    """Compare two stored fingerprints, returning a struct of their similarity (``likeness``) and shared ``passages``.

    A passage is a chain of matched anchors, described by its start offset in each text and its ``length``, in bytes.
    The result is null if either fingerprint is null.
    """
    passage_type = pa.struct(
        dict.fromkeys(("start", "other_start", "length"), pa.int64())
    )
    result_type = pa.struct(
        {"likeness": pa.float64(), "passages": pa.list_(passage_type)}
    )

    def compare_pair(
        *pair: str | None,
    ) -> tuple[float, list[tuple[int, int, int]]] | None:
        if None in pair:
            return None
        first, second = (
            np.frombuffer(base64.b64decode(encoded), ANCHOR_DTYPE) for encoded in pair
        )
        positions, shifts = match_anchors(first, second)
        is_chain_break = (np.diff(shifts) != 0) | (np.diff(positions) > syncmers.k)
        chains = np.split(
            np.column_stack([positions, shifts]), np.flatnonzero(is_chain_break) + 1
        )
        spans = (
            (*chain[0].tolist(), int(chain[-1, 0]) + syncmers.k)
            for chain in chains
            if len(chain)
        )
        return likeness(first, second), [
            (start, start + shift, end - start) for start, shift, end in spans
        ]

    @F.arrow_udf(MATCH_TYPE)
    def match(fingerprints: pa.Array, other_fingerprints: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    compare_pair,
                    fingerprints.to_pylist(),
                    other_fingerprints.to_pylist(),
                )
            ),
            result_type,
        )

    return match(fingerprint, other)


def match_anchors(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the matching anchors in the first text, and their shifts in the second.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other text. A pair matches if its shift is
    zero or equals that of the previous or next pair, which filters out isolated hash collisions.
    """
    (keys, positions), (other_keys, other_positions) = _build_occurrence_keys(
        first
    ), _build_occurrence_keys(second)
    other_indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    paired = np.flatnonzero(other_keys[other_indices] == keys)
    paired = paired[np.argsort(positions[paired])]
    shifts = other_positions[other_indices[paired]] - positions[paired]
    is_match = shifts == 0
    has_same_shift = shifts[1:] == shifts[:-1]
    is_match[1:] |= has_same_shift
    is_match[:-1] |= has_same_shift
    return positions[paired[is_match]], shifts[is_match]


def likeness(first: np.ndarray, second: np.ndarray) -> float:
    """Return the Dice similarity of two texts' anchors: 1 for identical texts, 0 for unrelated ones."""
    return 2 * len(match_anchors(first, second)[0]) / (len(first) + len(second))


def _build_occurrence_keys(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys combining each anchor's hash and occurrence number, and their positions in the text."""
    packed = np.sort(
        anchors["hash"].astype(np.int64) << 31 | anchors["gap"].cumsum(dtype=np.int64)
    )
    hashes = packed >> 31 << 31
    return (
        hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes),
        packed - hashes,
    )


def _encode_anchors(anchors: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [base64.b64encode(text_anchors.tobytes()) for text_anchors in anchors],
        pa.string(),
    )
