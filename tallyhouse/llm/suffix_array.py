"""Distributed suffix array and longest-common-prefix (LCP) array construction over symbol sequences.

Each input row is one symbol: ``doc_id``, ``place`` (a contiguous, 0-based position) and integer key columns. A repeat
cannot contain a symbol that occurs only once, so those symbols are dropped first. This splits documents into
*segments*, and each suffix stops at the end of its segment. A window partition covers at most one document or one
evenly sized slice, regardless of symbol skew.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import rebatch_by_group
from tallyhouse.llm.frames import materialize
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import add_row_number
from tallyhouse.runtime import get_shuffle_partitions

BLOCK_SUFFIXES = 1024
# Slices (key ranges) are hash-partitioned, so use several per task. Only the sample is collected to the driver.
SLICES_PER_TASK, SAMPLES_PER_SLICE = 4, 4


def build_suffix_array(symbols_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sort the suffixes that start with a repeated symbol, using prefix doubling.

    Returns each suffix's array index (``serial``), ``doc_id``, ``place``, segment ``end`` and ``ranks``. These are the
    ranks of its prefixes of 1, 2, 4, ... symbols, up to the first prefix that is unique or covers the whole suffix.

    Each pass doubles the prefix length and ranks each prefix by the ranks of its two halves. A segment is dropped from
    the loop once all its suffixes are resolved, so only long repeats need many passes.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    repeated_df = _add_rank(symbols_df, key_cols, symbols_df.count()).filter("repeated")
    with_gaps_df = repeated_df.withColumn(
        "gaps", F.col("place") - F.row_number().over(doc_window)
    )
    segmented_df = with_gaps_df.withColumn(
        "end", F.max("place").over(Window.partitionBy("doc_id", "gaps")) + 1
    )
    ranked_df = segmented_df.selectExpr("*", "array() AS ranks", "true AS open")
    pass_dfs = []
    prefix_length = 1
    while True:
        pass_dfs.append(materialize(_pair_with_next_rank(ranked_df, prefix_length)))
        active_df = pass_dfs[-1].filter("needed")
        if not (n_rows := active_df.count()):
            break
        ranked_df = _add_rank(active_df, ["first", "second"], n_rows)
        prefix_length = 2 * prefix_length
    resolved_df = union_all(
        pass_df.filter("ranks IS NOT NULL AND NOT open") for pass_df in pass_dfs
    )
    # Break ties between equal suffixes with a hashed per-segment terminator that is independent of corpus order.
    suffixes_df = resolved_df.select(
        "doc_id",
        "place",
        "end",
        "ranks",
        F.xxhash64("doc_id", "end").alias("terminator"),
    )
    return add_row_number(suffixes_df, ["ranks", "terminator", "doc_id", "place"]).drop(
        "terminator"
    )


def compute_lcp_array(suffix_array_df: DataFrame) -> DataFrame:
    """Return ``serial``, ``doc_id``, ``place`` and ``shared``, each suffix's LCP length with its predecessor.

    Most values are reducible: one less than the value of the suffix starting one position earlier. Only irreducible
    values are computed symbol by symbol, between the two powers of two implied by their ranks. Their lengths sum to
    O(n log n); see Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
    """
    previous_df = suffix_array_df.selectExpr(
        "serial + 1 AS serial", "struct(doc_id, place, end, ranks) AS other"
    )
    n_equal_ranks_sql = "array_position(array_append(zip_with(ranks, other.ranks, (a, b) -> a <=> b), false), false) - 1"
    pairs_df = suffix_array_df.join(previous_df, "serial", "left").selectExpr(
        "serial",
        "doc_id",
        "place",
        "other.doc_id AS other_doc",
        "other.place - place AS shift",
        "least(end - place, other.end - other.place) AS room",
        f"int(shiftleft(1L, int(coalesce({n_equal_ranks_sql}, 0))) div 2) AS proven",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    expected_match = F.lag(
        F.expr("if(proven > 0, array(other_doc, shift, place + 1), NULL)")
    ).over(doc_window)
    pairs_df = materialize(
        pairs_df.withColumn(
            "reducible",
            expected_match.eqNullSafe(F.array("other_doc", "shift", "place")),
        )
    )

    probes_df = pairs_df.filter(
        "NOT reducible AND proven BETWEEN 1 AND room - 1"
    ).selectExpr(
        "doc_id",
        "place",
        "other_doc",
        "shift",
        "explode(sequence(proven, least(2 * proven, room) - 1)) AS step",
    )
    symbols_df = suffix_array_df.selectExpr("doc_id", "place", "ranks[0]")
    mismatches_df = (
        probes_df.withColumns(
            {"here": F.expr("place + step"), "there": F.expr("place + step + shift")}
        )
        .join(symbols_df.toDF("doc_id", "here", "symbol"), ["doc_id", "here"])
        .join(
            symbols_df.toDF("other_doc", "there", "other_symbol"),
            ["other_doc", "there"],
        )
        .filter("symbol <> other_symbol")
        .groupBy("doc_id", "place")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.expr(
        "if(reducible, NULL, place + if(proven = 0, 0, coalesce(mismatch, room)))"
    )
    lcp_length = F.last(match_end, ignorenulls=True).over(doc_window) - F.col("place")
    return pairs_df.join(mismatches_df, ["doc_id", "place"], "left").select(
        "serial", "doc_id", "place", lcp_length.alias("shared")
    )


def find_longest_previous_factors(
    lcp_df: DataFrame, n_suffixes: int, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return ``doc_id``, ``place`` and the ``length`` of the longest substring starting there that also starts earlier.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier one. ``lcp_df`` is the
    output of :func:`compute_lcp_array` for an array of ``n_suffixes`` suffixes. An interval may span much of the
    array, so blocks are scanned independently. The few suffixes whose interval is still open at a block boundary are
    regrouped into larger blocks for the next pass.
    """
    factor_dfs, block_size = [], block_suffixes
    while True:
        blocks_df = lcp_df.withColumn(
            "block", F.expr(f"serial div {block_size}")
        ).repartition("block")
        resolve_partition = partial(
            _resolve_lcp_intervals, whole=block_size > n_suffixes
        )
        schema = "serial long, doc_id long, place int, shared int, length int"
        result_df = materialize(
            blocks_df.sortWithinPartitions("serial").mapInArrow(
                resolve_partition, schema
            )
        )
        factor_dfs.append(
            result_df.filter("length > 0").select("doc_id", "place", "length")
        )
        if block_size > n_suffixes:
            return union_all(factor_dfs)
        lcp_df = result_df.filter("length < 0").drop("length")
        block_size *= block_suffixes


def find_frequent_prefixes(
    lcp_df: DataFrame, min_occurrences: int, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return ``doc_id``, ``place`` and the length (``depth``) of each suffix's longest frequent prefix.

    This is the depth of the deepest LCP interval around the suffix with at least ``min_occurrences`` entries. Checking
    that many adjacent entries is sufficient, so each block needs only a few rows of the :func:`compute_lcp_array`
    output from beyond its boundaries.
    """
    overlap = min_occurrences - 1
    block_window = Window.partitionBy("block").orderBy("serial")
    block_ids_sql = f"sequence((serial - {overlap}) div {block_suffixes}, (serial + {overlap}) div {block_suffixes})"
    return (
        lcp_df.selectExpr("*", f"explode({block_ids_sql}) AS block")
        .withColumn(
            "shared_by_all",
            F.min("shared").over(block_window.rowsBetween(1 - overlap, 0)),
        )
        .withColumn(
            "depth", F.max("shared_by_all").over(block_window.rowsBetween(0, overlap))
        )
        .filter(f"block = serial div {block_suffixes} AND depth > 0")
        .select("doc_id", "place", "depth")
    )


def _add_rank(df: DataFrame, key_cols: Sequence[str], n_rows: int) -> DataFrame:
    """Add a ``rank`` that increases with the integer ``key_cols``, and a ``repeated`` flag for duplicate keys.

    ``df`` should be materialized and have ``n_rows`` rows. This is a sample sort: sampled keys are the slice boundaries,
    and a rank combines the slice id with the dense rank within the slice. A boundary sampled more than once may be a
    hot key. Its rows can be ranked without being co-located, so they are salted across all slices to avoid skew.
    """
    n_slices = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    row_hash_sql = "xxhash64(doc_id, place)"
    sample_interval = math.ceil(max(n_rows, 1) / (SAMPLES_PER_SLICE * n_slices))
    sample = sorted(
        df.filter(f"{row_hash_sql} % {sample_interval} = 0").select(*key_cols).collect()
    )
    sample_counts = Counter(sample)
    bounds = dict.fromkeys(sample[::SAMPLES_PER_SLICE])
    bounds_json = json.dumps(
        [{"least": bound, "hot": sample_counts[bound] > 1} for bound in bounds]
    )
    bounds_sql = f"from_json('{bounds_json}', 'array<struct<least: array<bigint>, hot: boolean>>')"
    steps_sql = ", ".join(
        str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)
    )
    binary_search_sql = f"aggregate(array({steps_sql}), -1, (at, step) -> if(get({bounds_sql}, at + step).least <= name, at + step, at))"
    sliced_df = (
        df.withColumn("name", F.array(*key_cols).cast("array<bigint>"))
        .selectExpr("*", f"{binary_search_sql} AS slice")
        .selectExpr(
            "*",
            f"(get({bounds_sql}, slice).hot AND get({bounds_sql}, slice).least = name) IS TRUE AS hot",
        )
        .selectExpr("*", f"if(hot, pmod({row_hash_sql}, {n_slices}), slice) AS meeting")
    )
    slice_window = Window.partitionBy("meeting").orderBy(*key_cols)
    sort_key = F.col("name")
    local_rank = F.when(F.col("hot"), 0).otherwise(F.dense_rank().over(slice_window))
    has_duplicate = sort_key.eqNullSafe(
        F.lag(sort_key).over(slice_window)
    ) | sort_key.eqNullSafe(F.lead(sort_key).over(slice_window))
    rank = F.shiftleft(F.col("slice").cast("long") + 1, 32) + local_rank
    return sliced_df.select(
        *df.columns,
        rank.alias("rank"),
        (F.col("hot") | has_duplicate).alias("repeated"),
    )


def _pair_with_next_rank(ranked_df: DataFrame, prefix_length: int) -> DataFrame:
    """Record each suffix's current prefix rank and pair it with the rank ``prefix_length`` positions later.

    A suffix stays ``open`` while its rank is tied and it is longer than the prefix. A resolved suffix may still be
    ``needed`` as the second half of another suffix's pair.
    """
    segment_window = Window.partitionBy("doc_id", "end").orderBy("place")
    window_cols = {
        "second": F.lead("first", prefix_length, -1).over(segment_window),
        "needed": F.bool_or("open").over(segment_window),
    }
    return ranked_df.selectExpr(
        "doc_id",
        "place",
        "end",
        "rank AS first",
        "if(open, concat(ranks, array(rank)), NULL) AS ranks",
        f"open AND repeated AND end - place > {prefix_length} AS open",
    ).withColumns(window_cols)


def _resolve_lcp_intervals(
    batches: Iterable[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Compute ``length`` for each suffix that has an earlier-starting suffix on both sides within its block.

    The rest are unresolved: their ``length`` is -1 and ``shared`` becomes the LCP with the previous unresolved suffix.
    If ``whole`` is true, the block is the entire array and its two ends close all intervals.
    """
    for batch, bounds in rebatch_by_group(batches, "block"):
        positions = list(
            zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist(), strict=True)
        )
        lcp = batch["shared"].to_pylist()
        lengths = [-1] * len(batch)
        for block_start, block_end in pairwise(bounds):
            # Monotonic stack of suffixes with no earlier-starting suffix to their right yet, in ascending position.
            stack: list[int] = []
            for index in range(block_start, block_end):
                while stack and positions[stack[-1]] > positions[index]:
                    stacked_index = stack.pop()
                    if stack or whole:
                        lcp[index], lengths[stacked_index] = sorted(
                            (lcp[stacked_index], lcp[index])
                        )
                stack.append(index)
            for stacked_index in stack if whole else ():
                lengths[stacked_index] = lcp[stacked_index]
        result_cols = {
            "shared": np.array(lcp, np.int32),
            "length": np.array(lengths, np.int32),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("serial", "doc_id", "place")} | result_cols
        )
