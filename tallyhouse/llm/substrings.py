"""Exact deduplication of long substrings using sparse suffix arrays built with deep-shallow sorting.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the shorter substring in it with the
smallest hash, so equal windows have the same anchor at the same offset. Consecutive windows usually share an anchor
and form a *segment*, which leaves about 1% of the suffixes to sort:

1. Count anchors by hash. Only segments whose anchor occurs more than once are extracted from the text and shuffled.
2. Bucket segments by anchor, then sort both the suffixes after the anchor and the reversed prefixes before it. Two
   windows are equal if and only if they share a longest-common-prefix (LCP) interval in both arrays.
3. Split oversized buckets into salted partitions. Each partition forwards one copy of each of its windows to another
   pass with longer, more selective anchors. Eventually the anchor is the whole window.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN,
    MIX_FIRST,
    TextBuffer,
    chunk_batches,
    sliding_min,
    rebatch_by_group,
)
from tallyhouse.llm.deep_shallow import common_prefix_length, deep_shallow_sort
from tallyhouse.llm.frames import (
    partition_and_sort_by_key,
    add_salt,
    materialize,
    select_valid_texts,
    aggregate_salted,
    join_salted_aggregates,
)
from tallyhouse.operators.joins import union_all

MIN_REPEAT_BYTES = 400
BUCKET_SUFFIXES = 500
# The slack (the number of window bytes outside the anchor) shrinks by this factor after each pass.
NARROWING_FACTOR = 16


def remove_repeated_substrings(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary. Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes, which may end in
    the middle of a UTF-8 character.

    Null text is treated as empty and rows with a null ``doc_id`` are dropped. Duplicate ids keep the maximum text, so
    a duplicated row does not match itself. ``bucket_suffixes`` limits how much is sorted at once and does not affect
    the result.
    """
    texts_df = select_valid_texts(docs_df).selectExpr("doc_id", "binary(text) AS text")
    with_spans_df = texts_df.join(
        _find_repeated_spans(texts_df, length, bucket_suffixes).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    return with_spans_df.withColumn("spans", F.coalesce("spans", F.array())).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    if length < 1 or bucket_suffixes < 2:
        raise ValueError(
            "A repeat needs at least one byte, and a bucket at least two suffixes."
        )
    fragments_df = texts_df.selectExpr("doc_id", "0L AS origin", "text")
    slack = 2 * length // 3
    range_dfs = []
    while not range_dfs or not fragments_df.isEmpty():
        segments_df = partition_and_sort_by_key(
            _extract_candidate_segments(fragments_df, length, slack, bucket_suffixes),
            "part",
        )
        sort_partition = partial(_sort_buckets, length=length, slack=slack)
        result_df = materialize(
            segments_df.mapInArrow(
                sort_partition, "doc_id long, start long, end long, text binary"
            )
        )
        range_dfs.append(result_df.filter("text IS NULL").drop("text"))
        fragments_df = result_df.filter("text IS NOT NULL").selectExpr(
            "doc_id", "start AS origin", "text"
        )
        slack //= NARROWING_FACTOR
    return _merge_overlapping_ranges(union_all(range_dfs))


def _extract_candidate_segments(
    fragments_df: DataFrame, length: int, slack: int, bucket_suffixes: int
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once and assign each a salted partition key, ``part``."""
    find_segments = partial(_find_anchor_segments, length=length, slack=slack)
    schema = (
        "doc_id long, origin long, start int, size int, lead int, run int, anchor long"
    )
    segments_df = add_salt(
        materialize(fragments_df.mapInArrow(find_segments, schema)),
        "doc_id",
        "origin",
        "start",
    )
    bucket_stats_df = aggregate_salted(
        segments_df,
        ["anchor"],
        F.expr("count(*) AS suffixes"),
        F.expr("max(run) > 0 AS periodic"),
    )
    candidates_df = join_salted_aggregates(
        segments_df, bucket_stats_df.filter("suffixes > 1 OR periodic"), ["anchor"]
    )
    salt = F.pmod(
        F.xxhash64("start", "origin", "doc_id"),
        F.ceil(F.col("suffixes") / bucket_suffixes),
    )
    is_split = F.col("suffixes") > bucket_suffixes
    slice_spec = F.struct(
        "start",
        "size",
        "lead",
        "run",
        F.xxhash64("anchor", salt).alias("part"),
        is_split.alias("divided"),
    )
    slice_specs_df = candidates_df.groupBy("doc_id", "origin").agg(
        F.collect_list(slice_spec).alias("cuts")
    )
    return fragments_df.join(
        slice_specs_df.hint("shuffle_hash"), ["doc_id", "origin"]
    ).mapInArrow(
        _slice_segments,
        "part long, divided boolean, doc_id long, start long, lead int, run int, text binary",
    )


def _find_anchor_segments(
    batches: Iterable[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's ``start`` within its text fragment, its ``size`` and its anchor offset, ``lead``.

    Periodic text produces one segment per period. Consecutive identical segments are collapsed into the first, and
    ``run`` holds the number of bytes they span.
    """
    anchor_length = length - slack
    for chunk in chunk_batches(batches):
        texts = TextBuffer.of(chunk["text"])
        anchor_prefixes = texts.octets() << 8 * max(0, 8 - anchor_length)
        hash_and_position = (
            anchor_prefixes ^ GOLDEN
        ) * MIX_FIRST >> 32 << 32 | np.arange(len(anchor_prefixes), dtype=np.uint64)
        window_anchors = sliding_min(hash_and_position, slack + 1).astype(np.uint32)
        window_start_limits = np.maximum(texts.starts, texts.ends - length + 1)
        boundaries = np.union1d(
            np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1,
            [texts.starts, window_start_limits],
        )
        in_bounds = (
            boundaries[:-1] < window_start_limits[texts.rows_at(boundaries[:-1])]
        )
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] + length - 1
        if not len(starts):
            continue
        rows = texts.rows_at(starts)
        anchor_starts = window_anchors[starts].astype(np.int64)
        anchor_hashes = texts.hashes(anchor_starts, anchor_starts + anchor_length)
        equals_previous = np.append(
            False, (anchor_hashes[1:] == anchor_hashes[:-1]) & (rows[1:] == rows[:-1])
        )
        for i in np.flatnonzero(equals_previous).tolist():
            equals_previous[i] = (
                texts.raw[starts[i] : ends[i]] == texts.raw[starts[i - 1] : ends[i - 1]]
            )
        first_in_run = np.flatnonzero(~equals_previous)
        last_in_run = np.append(first_in_run[1:], len(starts)) - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows[first_in_run]),
                "origin": chunk["origin"].take(rows[first_in_run]),
                "start": (starts - texts.starts[rows])[first_in_run].astype(np.int32),
                "size": (ends - starts)[first_in_run].astype(np.int32),
                "lead": (anchor_starts - starts)[first_in_run].astype(np.int32),
                "run": np.where(
                    last_in_run > first_in_run,
                    ends[last_in_run] - starts[first_in_run],
                    0,
                ).astype(np.int32),
                "anchor": anchor_hashes[first_in_run].view(np.int64),
            }
        )


def _slice_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        texts, slice_specs = chunk[
            "text"
        ].to_pylist(), pa.RecordBatch.from_struct_array(chunk["cuts"].flatten())
        rows = np.repeat(np.arange(len(chunk)), chunk["cuts"].value_lengths())
        locations = zip(
            rows.tolist(),
            slice_specs["start"].to_pylist(),
            slice_specs["size"].to_pylist(),
            strict=True,
        )
        yield pa.record_batch(
            {
                "part": slice_specs["part"],
                "divided": slice_specs["divided"],
                "doc_id": chunk["doc_id"].take(rows),
                "start": chunk["origin"].to_numpy()[rows]
                + slice_specs["start"].to_numpy(),
                "lead": slice_specs["lead"],
                "run": slice_specs["run"],
                "text": [
                    texts[row][start : start + size] for row, start, size in locations
                ],
            }
        )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate byte ranges with a null ``text``, and ranges that need another pass with their text."""
    for batch, _ in rebatch_by_group(batches, "part"):
        texts, anchor_offsets = batch["text"].to_pylist(), batch["lead"].to_numpy()
        buckets: dict[tuple[int, bytes], list[int]] = {}
        reversed_prefixes, suffixes = [], []
        for index, (partition_key, text, offset) in enumerate(
            zip(batch["part"].to_pylist(), texts, anchor_offsets.tolist(), strict=True)
        ):
            buckets.setdefault(
                (partition_key, text[offset : offset + length - slack]), []
            ).append(index)
            reversed_prefixes.append(text[:offset][::-1])
            suffixes.append(text[offset + length - slack :])
        is_repeated, is_extra_copy = _mark_duplicate_windows(
            *(
                _build_suffix_array(side, buckets.values())
                for side in (reversed_prefixes, suffixes)
            ),
            slack,
        )
        run_lengths = batch["run"].to_numpy()
        periodic_indices = np.flatnonzero(run_lengths)
        yield _build_range_batch(
            batch, periodic_indices, 0, run_lengths[periodic_indices]
        )
        yield _build_range_batch(
            batch, *_compute_covered_ranges(is_repeated, anchor_offsets, length)
        )
        offset = np.arange(slack + 1)[:, None]
        in_segment = (offset <= anchor_offsets) & (
            slack - offset <= np.fromiter(map(len, suffixes), np.int64)
        )
        is_pending = (
            in_segment
            & ~is_extra_copy
            & batch["divided"].to_numpy(zero_copy_only=False)
        )
        pending_indices, starts, ends = _compute_covered_ranges(
            is_pending, anchor_offsets, length
        )
        pending_texts = [
            texts[row][start:end]
            for row, start, end in zip(pending_indices, starts, ends, strict=True)
        ]
        yield _build_range_batch(batch, pending_indices, starts, ends, pending_texts)


def _build_suffix_array(
    suffixes: list[bytes], buckets: Iterable[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix order within each bucket and the LCP array, where -1 marks the start of a bucket."""
    order, lcp = [], []
    for bucket in buckets:
        sorted_indices = deep_shallow_sort(suffixes, bucket)
        order += sorted_indices
        lcp += [
            -1,
            *(
                common_prefix_length(suffixes[left], suffixes[right])
                for left, right in pairwise(sorted_indices)
            ),
        ]
    return np.array(order), np.array(lcp)


def _mark_duplicate_windows(
    prefix_arrays: tuple[np.ndarray, np.ndarray],
    suffix_arrays: tuple[np.ndarray, np.ndarray],
    slack: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by anchor offset and segment: all duplicated windows, and all but one copy of each."""
    (prefix_order, prefix_lcp), (suffix_order, suffix_lcp) = (
        prefix_arrays,
        suffix_arrays,
    )
    n_segments = len(suffix_order)
    prefix_ranks = np.argsort(prefix_order)[suffix_order]
    equals_next, equals_previous = np.zeros((2, slack + 1, n_segments), bool)
    for offset in range(slack + 1):
        interval_ids = (
            np.cumsum(suffix_lcp < slack - offset) * (n_segments + 1)
            + np.cumsum(prefix_lcp < offset)[prefix_ranks]
        )
        order = np.argsort(interval_ids, kind="stable")
        ties = np.flatnonzero(np.diff(interval_ids[order]) == 0)
        equals_next[offset, suffix_order[order[ties]]] = equals_previous[
            offset, suffix_order[order[ties + 1]]
        ] = True
    return equals_next | equals_previous, equals_previous


def _compute_covered_ranges(
    window_mask: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of segments with a marked window, and the byte range those windows cover in each.

    The range is contiguous because every window in a segment contains the anchor.
    """
    indices = np.flatnonzero(window_mask.any(axis=0))
    min_offsets = window_mask.argmax(axis=0)
    max_offsets = len(window_mask) - 1 - window_mask[::-1].argmax(axis=0)
    return (
        indices,
        (anchor_offsets - max_offsets)[indices],
        (anchor_offsets - min_offsets + length)[indices],
    )


def _build_range_batch(
    batch: pa.RecordBatch,
    indices: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
    texts: list[bytes] | None = None,
) -> pa.RecordBatch:
    segment_starts = batch["start"].to_numpy()[indices]
    text_column = (
        pa.nulls(len(indices), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(indices),
            "start": segment_starts + starts,
            "end": segment_starts + ends,
            "text": text_column,
        }
    )


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted array of ``spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts_df = ranges_df.withColumn(
        "opens",
        F.when(F.col("start") <= previous_max_end, None).otherwise(F.col("start")),
    )
    span_groups = span_starts_df.select(
        "doc_id", F.max("opens").over(doc_window).alias("opens"), "end"
    ).groupBy("doc_id", "opens")
    merged_df = span_groups.agg(
        F.struct(F.col("opens").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )

    for chunk in chunk_batches(batches):
        texts = chunk["text"].to_pylist()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": list(map(len, texts)),
                "spans": chunk["spans"],
                "kept": list(map(remove_from_text, texts, chunk["spans"].to_pylist())),
            }
        )
