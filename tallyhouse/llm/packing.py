"""Bin packing of token pieces into sequences, using the Martello-Toth reduction followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram, whose
size is bounded by the sequence capacity. The plan stores ranges of identically packed sequences, so its size does not
depend on the number of pieces. Spark then assigns row numbers in length order and maps each row number to a slot.

The reduction is from Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.tokens import SEQUENCE_TOKENS
from tallyhouse.operators.ordered import add_row_number


class SlotRange(NamedTuple):
    """``sequences`` consecutive sequences from id ``first``, each with ``copies`` pieces of ``length`` at ``offset``."""

    length: int
    first: int
    sequences: int
    copies: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows of ``doc_id``, ``piece`` and ``length``, adding ``sequence_id``, ``offset`` and ``reduced``.

    ``reduced`` is true if the sequence was fixed by the dominance reduction. Existing columns with these three names
    are replaced; all others are preserved. Rows are not deduplicated, and ties are broken by id and piece number.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    pieces_df = materialize(pieces.drop("sequence_id", "offset", "reduced"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces_df.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length between 1 and {capacity}."
        )
    slots, num_reduced = plan_sequences(counts)
    broadcast_plan = pieces_df.sparkSession.sparkContext.broadcast(
        np.array(sorted(slots), np.int64).reshape(-1, len(SlotRange._fields))
    )

    @F.arrow_udf("sequence_id long, offset long, reduced boolean")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        all_ranges = SlotRange(*broadcast_plan.value.T)
        row_idx = row_numbers.to_numpy() - 1
        range_offsets = lengths_to_offsets(all_ranges.sequences * all_ranges.copies)
        range_idx = np.searchsorted(range_offsets, row_idx, "right") - 1
        matched = SlotRange(*broadcast_plan.value[range_idx].T)
        sequence_idx, copy_idx = np.divmod(
            row_idx - range_offsets[range_idx], matched.copies
        )
        columns = [
            matched.first + sequence_idx,
            matched.offset + copy_idx * matched.length,
            matched.first < num_reduced,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset", "reduced"])

    sort_cols = ["length", "doc_id", "piece"]
    ranked = add_row_number(
        pieces_df.select(*sort_cols, F.struct("*").alias("row")), sort_cols
    )
    return ranked.select("row", assign_slots("serial").alias("slot")).select(
        "row.*", "slot.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_sequences(counts: np.ndarray) -> tuple[list[SlotRange], int]:
    """Build a packing plan for ``counts[length]`` pieces of each length, with capacity ``len(counts) - 1``.

    Returns the slot ranges and the number of sequences fixed by the reduction, which get the lowest sequence ids.
    """
    remaining, slots, num_reduced = counts.copy(), [], 0
    for lengths, num_sequences in reduce_by_dominance(remaining):
        slots += [
            SlotRange(length, num_reduced, num_sequences, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        num_reduced += num_sequences
    return [*slots, *_best_fit_decreasing(remaining, num_reduced)], num_reduced


def reduce_by_dominance(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield sets of lengths that belong to an optimal packing, with their counts, removing them from ``counts``.

    Removing pieces only eliminates alternatives, so a set stays dominant until one of its lengths is exhausted, and
    other sets may become dominant. The scan over lengths therefore repeats until it reaches a fixed point.
    """
    previous_total = None
    while previous_total != counts.sum():
        previous_total = counts.sum()
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length)) is not None
            ):
                required = Counter((length, *partners))
                num_sequences = min(
                    int(counts[piece_length]) // copies
                    for piece_length, copies in required.items()
                )
                for piece_length, copies in required.items():
                    counts[piece_length] -= num_sequences * copies
                yield (length, *partners), num_sequences


def _find_dominant_partners(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two lengths that are provably optimal to pack with a piece, or None if this cannot be proven.

    The lengths are dominant if any other feasible set can be partitioned into one subset per returned length, with
    each subset summing to at most that length.
    """
    free_space = len(counts) - 1 - length
    candidate_counts = np.minimum(counts - (np.arange(len(counts)) == length), 3)[
        : free_space + 1
    ]
    candidates = np.repeat(np.arange(free_space + 1), candidate_counts)
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    max_partners = int(np.sum(np.cumsum(candidates[:3]) <= free_space))
    if max_partners == 1 or largest == free_space:
        return (largest,)
    if max_partners > 2:
        return None
    # For each candidate, find the longest preceding candidate in sorted order such that both fit.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if largest >= (longer + shorter).max():
        return (largest,)
    if longer[-1] == largest and shorter[-1] == shorter.max():
        return largest, int(shorter[-1])
    return None


def _best_fit_decreasing(
    counts: np.ndarray, next_sequence_id: int
) -> Iterator[SlotRange]:
    """Place pieces, longest first, where they leave the least free space, one range of equal sequences at a time."""
    capacity = len(counts) - 1
    ranges_by_space: list[list[tuple[int, int]]] = [[] for _ in counts]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if ranges_by_space[space]),
                capacity,
            )
            # After receiving a piece, a sequence remains the best fit for that length until it runs out of space.
            copies = min(free_space // length, remaining)
            first_id, num_available = (
                ranges_by_space[free_space].pop()
                if free_space < capacity
                else (next_sequence_id, remaining // copies)
            )
            num_used = min(num_available, remaining // copies)
            yield SlotRange(length, first_id, num_used, copies, capacity - free_space)
            ranges_by_space[free_space - copies * length].append((first_id, num_used))
            if num_used < num_available:
                ranges_by_space[free_space].append(
                    (first_id + num_used, num_available - num_used)
                )
            next_sequence_id = max(next_sequence_id, first_id + num_used)
            remaining -= num_used * copies
