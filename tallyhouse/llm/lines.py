"""Line-level deduplication using a suffix array over each document's sequence of line ids.

Matching runs of consecutive lines removes menus and licence blocks made of many short lines, while keeping a blank
line or a "Yes." that repeats only by coincidence. Short runs that occur frequently are removed as boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import deduplicate_by_id, materialize
from tallyhouse.llm.suffix_array import (
    BLOCK_SUFFIXES,
    compute_lcp_array,
    find_frequent_prefixes,
    find_longest_previous_factors,
    build_suffix_array,
)

MIN_RUN_CHARS = 50
MIN_FREQUENT_COPIES = 5


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    block_suffixes: int = BLOCK_SUFFIXES,
    frequent_copies: int = MIN_FREQUENT_COPIES,
) -> DataFrame:
    """Remove long or frequent runs of whole lines from each ``text`` if they also occur earlier in the corpus.

    A duplicate run is removed if it has at least ``min_chars`` characters, or if it is non-blank and occurs at least
    ``frequent_copies`` times in total. Other repeats may be coincidental and are kept.

    Lines are split on line feeds, which do not count as characters, and compared exactly. Occurrences are ordered by
    ``doc_id`` and line number, so the first occurrence of every line is kept. Runs are detected on the original input.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` lines, the maximal removed ``runs`` as
    zero-based line ranges (``end`` exclusive), and the input ``row`` with its text cleared. A null text stays null
    and has no lines. Rows with a null ``doc_id`` are dropped; for duplicate ids, the maximum text is used.
    """
    if frequent_copies < 2:
        raise ValueError("A frequent run has at least 2 copies.")
    unique_docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    docs_with_runs = unique_docs.join(
        _find_maximal_runs(unique_docs, block_suffixes, frequent_copies).hint(
            "shuffle_hash"
        ),
        "doc_id",
        "left",
    )

    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice("lines", start + 1, F.greatest(end - start, F.lit(0)))

    def is_long_run(run: Column) -> Column:
        return F.length(F.array_join(slice_lines(run.start, run.end), "")) >= min_chars

    def is_removable_short_run(run: Column) -> Column:
        """Check that a run is non-blank and not contained in a long run, using binary search over the long runs."""
        preceding_idx = F.aggregate(
            F.lit([1 << bit for bit in range(30, -1, -1)]),
            F.lit(-1),
            lambda idx, step: F.when(
                F.get("long_runs", idx + step).start <= run.start, idx + step
            ).otherwise(idx),
        )
        not_contained = run.end > F.coalesce(
            F.get("long_runs", preceding_idx).end, F.lit(0)
        )
        return not_contained & F.array_join(slice_lines(run.start, run.end), "").rlike(
            r"(?U)\S"
        )

    kept_segments = F.zip_with(
        F.array_prepend("runs.end", 0),
        F.array_append("runs.start", F.col("n_lines")),
        slice_lines,
    )
    return (
        docs_with_runs.withColumn("lines", F.split("text", "\n"))
        .withColumn("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withColumn("long_runs", F.filter("repeated", is_long_run))
        .withColumn("short_runs", F.filter("frequent", is_removable_short_run))
        .withColumn(
            "runs",
            F.coalesce(F.sort_array(F.concat("long_runs", "short_runs")), F.array()),
        )
        .withColumn("kept", F.flatten(kept_segments))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            "n_lines",
            (F.col("n_lines") - F.coalesce(F.array_size("kept"), F.lit(0))).alias(
                "n_removed"
            ),
            "runs",
            "row",
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    frequent_copies: int = MIN_FREQUENT_COPIES,
) -> DataFrame:
    """Apply :func:`dedup_lines`, preserving all columns, and drop documents that become blank as a result."""
    deduped = dedup_lines(docs, min_chars, frequent_copies=frequent_copies)
    remaining = deduped.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_maximal_runs(
    texts: DataFrame, block_suffixes: int, frequent_copies: int
) -> DataFrame:
    """Return each document's maximal ``repeated`` and ``frequent`` runs.

    A run is maximal if no longer run of the same type contains it. Each array is ascending by both start and end.
    """
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    # Two hashes form a 128-bit line id, making collisions unlikely even across a trillion lines.
    line_ids = lines.selectExpr(
        "doc_id", "place", "xxhash64(1, line) AS high", "xxhash64(2, line) AS low"
    )
    suffix_array = build_suffix_array(materialize(line_ids), ["high", "low"])
    lcp_array = materialize(compute_lcp_array(suffix_array))
    previous_factors = find_longest_previous_factors(
        lcp_array, suffix_array.count(), block_suffixes
    )
    frequent_prefixes = find_frequent_prefixes(
        lcp_array, frequent_copies, block_suffixes
    )
    runs = previous_factors.join(
        frequent_prefixes.hint("shuffle_hash"), ["doc_id", "place"], "left"
    ).selectExpr(
        "doc_id",
        "place AS start",
        "place + length AS repeated",
        "place + least(length, coalesce(depth, 0)) AS frequent",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    run_types = ("repeated", "frequent")

    def get_run_if_maximal(end: Column) -> Column:
        return F.when(
            end > F.greatest("start", F.lag(end).over(doc_window)),
            F.struct("start", end.alias("end")),
        )

    maximal_runs = runs.select(
        "doc_id", *(get_run_if_maximal(F.col(name)).alias(name) for name in run_types)
    )
    return maximal_runs.groupBy("doc_id").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in run_types)
    )
