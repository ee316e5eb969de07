"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

Items and documents are tokenized into lowercase words without punctuation. Every item-sized window of every document
is hashed to LSH keys as in :mod:`tallyhouse.llm.cgk`, and each window that collides with an item is verified by exact
edit distance. Executors index the items in blocks of bounded size and write the indexes to shared storage. The
documents are scanned once per block but never shuffled.

The same scan runs an exact text search for items that LSH cannot match reliably: short items, and items in scripts
without spaces, whose first and last words may merge with the surrounding text.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    TextBuffer,
    lengths_to_offsets,
    chunk_batches,
    mix64,
    concat_ranges,
    find_true_runs,
    pad_segments,
)
from tallyhouse.llm.cgk import KEY_WORDS, LshTable, Repetition
from tallyhouse.llm.frames import deduplicate_by_id, materialize, select_valid_texts
from tallyhouse.llm.phrases import UNSPACED_SCRIPTS, PhraseIndex
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime import new_scratch_path, get_shuffle_partitions

NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
CALIBRATION_SAMPLES = 1500
MAX_REPETITIONS = 256
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "word_start": pa.int64(),
        "item_words": pa.int64(),
        "edits": pa.int64(),
        "verbatim_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchOptions:
    """Thresholds for matching documents against benchmark items.

    A window matches if its word-level edit distance to the item is at most ``max_edit_rate`` times the item's length,
    or if it contains ``excerpt_words`` consecutive words of the item. Items shorter than ``min_words`` words require a
    complete, exact match. LSH repetitions are added until the target ``recall`` is reached on calibration samples:
    copies with the maximum allowed edits, and minimum-length excerpts. Exact copies are always found. Each block of
    items holds about ``block_bytes`` of text.
    """

    max_edit_rate: float = 0.15
    excerpt_words: int = 13
    min_words: int = 8
    recall: float = 0.995
    block_bytes: int = 1 << 20

    def allowed_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``n_words`` words."""
        return int(self.max_edit_rate * n_words + 1e-9)


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return the best window for each matching pair of ``doc_id`` and ``item_id``.

    ``word_start`` is the index of the document word aligned with the item's first word. ``edits`` is the edit distance
    to the full item of ``item_words`` words, and ``verbatim_words`` is the longest unchanged run in that alignment.

    A null text is treated as empty. Documents with a null ``doc_id`` are dropped, and duplicate IDs keep the greatest
    text. Benchmark rows are deduplicated, and a null ``item_id`` is preserved in the output.
    """
    if min(options.min_words, options.excerpt_words) < KEY_WORDS:
        raise ValueError(
            f"Items and excerpts need at least {KEY_WORDS} words to have a key."
        )
    texts_df = select_valid_texts(docs_df)
    items_df = materialize(
        benchmark_df.where("text <> ''")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / options.block_bytes
    )
    blocks_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )
    match_dfs = [
        _find_block_matches(texts_df, index_df, options)
        for index_df in _build_indexes(blocks_df, options)
    ]
    matches_df = union_all(
        match_dfs
        or [docs_df.sparkSession.createDataFrame([], from_arrow_schema(MATCH_SCHEMA))]
    )
    best_match = F.min(
        F.struct("edits", "word_start", "item_words", "verbatim_words")
    ).alias("best")
    return (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    deduped_df = deduplicate_by_id(docs_df)
    contaminated_df = find_benchmark_matches(deduped_df, benchmark_df, options).select(
        "doc_id"
    )
    return deduped_df.join(
        contaminated_df.hint("shuffle_hash"),
        deduped_df["doc_id"] == contaminated_df["doc_id"],
        "left_anti",
    )


def substring_edit_distance(item: list[int], window: list[int]) -> int:
    """Return the minimum edit distance between ``item`` and any substring of ``window``.

    Uses the bit-vector algorithm of Myers (1999): ``vert_pos`` and ``vert_neg`` encode the +1 and -1 vertical deltas
    in a column of the dynamic programming matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for word in window:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


@dataclass(frozen=True)
class HashedTexts:
    """Texts stored as one flat array of word hashes, with a 0 terminating each text."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> HashedTexts:
        """Lowercase the texts, tokenize them into alphanumeric words and hash each word."""
        texts = TextBuffer.of(
            pc.replace_substring_regex(
                pc.utf8_lower(column), NON_ASCII_PUNCTUATION, " "
            )
        )
        words = texts.words(ALPHANUMERIC)
        return cls(
            *pad_segments(
                mix64(texts.hashes(words.starts, words.ends)) | 1, words.bounds, 1
            ),
            np.diff(words.bounds),
        )

    def text(self, row: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.starts[row] : self.starts[row] + self.lengths[row]]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the flat array to row indices and word offsets within those rows."""
        rows = np.searchsorted(self.starts, positions, "right") - 1
        return rows, positions - self.starts[rows]


def key_tables(items: HashedTexts, options: MatchOptions) -> list[LshTable]:
    """Build LSH tables, adding repetitions until every item has a key and calibration samples reach the target recall.

    Short items and excerpts have the fewest bands, so the shortest 10% of items and the excerpts must each reach the
    target recall on their own as well.
    """
    if not len(items.starts):
        return []
    rng = np.random.default_rng(0)
    rows_by_length = np.argsort(items.lengths, kind="stable")
    pools = rows_by_length, rows_by_length[: len(rows_by_length) // 10 + 1]
    edited_rows = np.concatenate(
        [rng.choice(pool, CALIBRATION_SAMPLES) for pool in pools]
    )
    samples = [
        _apply_random_edits(
            items.text(row), options.allowed_edits(items.lengths[row]), rng
        )
        for row in edited_rows
    ]
    excerpt_rows = rng.choice(rows_by_length, CALIBRATION_SAMPLES)
    samples += [
        _sample_excerpt(items.text(row), options.excerpt_words, rng)
        for row in excerpt_rows
    ]
    source_rows = np.append(edited_rows, excerpt_rows)
    lengths = np.array(list(map(len, samples)))
    sample_texts = HashedTexts(
        *pad_segments(np.concatenate(samples), lengths_to_offsets(lengths), 1), lengths
    )
    tables = []
    has_key = np.zeros(len(items.starts), bool)
    is_found = np.zeros(len(source_rows), bool)
    for seed in range(MAX_REPETITIONS):
        tables.append(LshTable.of(Repetition.draw(seed), items.words, items.starts))
        has_key[items.locate(tables[-1].places)[0]] = True
        sample_rows, item_rows, _ = _find_candidates(sample_texts, items, tables[-1:]).T
        is_found[sample_rows[source_rows[sample_rows] == item_rows]] = True
        recall = is_found.reshape(-1, CALIBRATION_SAMPLES).mean(axis=1).min()
        if has_key.all() and recall >= options.recall:
            return tables
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions reach a recall of only {recall:.3f} with {options}."
    )


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``edits`` random word deletions, substitutions and insertions."""
    edit_positions = rng.choice(len(words), edits, replace=False)
    repeats = np.ones(len(words), np.int64)
    repeats[edit_positions] = rng.integers(3, size=edits)
    edited = np.repeat(words, repeats)
    new_positions = np.cumsum(repeats)[edit_positions[repeats[edit_positions] > 0]] - 1
    edited[new_positions] = (
        rng.integers(1 << 64, size=len(new_positions), dtype=np.uint64) | 1
    )
    return edited


def _sample_excerpt(
    words: np.ndarray, length: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``length`` consecutive words from a random offset, or all words if the text is shorter."""
    start = rng.integers(max(len(words) - length, 0) + 1)
    return words[start : start + length]


def _find_candidates(
    docs: HashedTexts, items: HashedTexts, tables: list[LshTable]
) -> np.ndarray:
    """Return distinct LSH candidates as (document row, item row, word offset of the item in the document)."""
    candidates = [np.empty((0, 3), np.int64)]
    for table in tables:
        for doc_positions, bucket_starts, bucket_ends in table.collisions(docs.words):
            if (counts := bucket_ends - bucket_starts).any():
                doc_rows, doc_offsets = docs.locate(np.repeat(doc_positions, counts))
                item_rows, item_offsets = items.locate(
                    table.places[concat_ranges(bucket_starts, counts)]
                )
                candidates.append(
                    np.column_stack([doc_rows, item_rows, doc_offsets - item_offsets])
                )
    return np.unique(np.concatenate(candidates), axis=0)


def _verify_candidate(
    doc: np.ndarray, item: np.ndarray, start: int, options: MatchOptions
) -> tuple[int, int] | None:
    """Return the edit distance and longest verbatim run of the item-sized window at ``start``, or None if no match."""
    max_edits = options.allowed_edits(len(item))
    window_start = max(start, 0)
    window_end = min(start + len(item), len(doc))
    run_starts, run_ends = find_true_runs(
        doc[window_start:window_end] == item[window_start - start : window_end - start]
    )
    verbatim_words = int((run_ends - run_starts).max(initial=0))
    edits = substring_edit_distance(
        item.tolist(),
        doc[max(window_start - max_edits, 0) : window_end + max_edits].tolist(),
    )
    return (
        (edits, verbatim_words)
        if edits <= max_edits or verbatim_words >= options.excerpt_words
        else None
    )


@dataclass(frozen=True)
class ItemIndex:
    """Index for one block of items: ``keyed`` lists the rows matched by LSH, and ``phrases`` handles exact search."""

    ids: list[int | None]
    items: HashedTexts
    keyed: np.ndarray
    phrases: PhraseIndex

    @classmethod
    def of(cls, block: pa.Table, options: MatchOptions) -> ItemIndex:
        """Build an index from rows of ``item_id`` and ``text`` in any order."""
        sorted_block = block.sort_by("text")
        texts = sorted_block["text"].combine_chunks()
        items = HashedTexts.of(texts)
        is_short = items.lengths < options.min_words
        exact_rows = np.flatnonzero(
            is_short
            | pc.match_substring_regex(texts, UNSPACED_SCRIPTS).to_numpy(
                zero_copy_only=False
            )
        )
        return cls(
            sorted_block["item_id"].to_pylist(),
            items,
            np.flatnonzero(~is_short),
            PhraseIndex.of(texts, exact_rows),
        )

    def keyed_items(self) -> HashedTexts:
        """Return the items that are long enough for :func:`key_tables`."""
        return replace(
            self.items,
            starts=self.items.starts[self.keyed],
            lengths=self.items.lengths[self.keyed],
        )

    def search(
        self,
        batches: Iterable[pa.RecordBatch],
        tables: list[LshTable],
        options: MatchOptions,
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches with the best match for each matching document-item pair."""
        items = self.items
        keyed_items = self.keyed_items()
        for chunk in chunk_batches(batches):
            docs, exact_matches = (
                HashedTexts.of(chunk["text"]),
                self.phrases.find(chunk["text"]).tolist(),
            )
            best_matches = {
                (doc_row, item_row): (0, len(items.text(item_row)), start)
                for doc_row, item_row, start in exact_matches
            }
            candidates = _find_candidates(docs, keyed_items, tables)
            candidates[:, 1] = self.keyed[candidates[:, 1]]
            for doc_row, item_row, start in candidates.tolist():
                min_edits = best_matches.get((doc_row, item_row), (math.inf,))[0]
                match = min_edits > 0 and _verify_candidate(
                    docs.text(doc_row), items.text(item_row), start, options
                )
                if match and match[0] < min_edits:
                    best_matches[doc_row, item_row] = *match, start
            rows = [
                (
                    chunk["doc_id"][doc_row].as_py(),
                    self.ids[item_row],
                    start,
                    len(items.text(item_row)),
                    edits,
                    verbatim_words,
                )
                for (doc_row, item_row), (
                    edits,
                    verbatim_words,
                    start,
                ) in best_matches.items()
            ]
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), MATCH_SCHEMA
                )


def _build_indexes(blocks_df: DataFrame, options: MatchOptions) -> list[DataFrame]:
    """Index each ``block`` of items in a task, storing the pickled :class:`ItemIndex` followed by its LSH tables."""

    def build_index(block: pa.Table) -> pa.Table:
        index = ItemIndex.of(block, options)
        # Pickle only the fields: classes are pickled by reference, and executors may not have this package installed.
        parts = [
            pickle.dumps(astuple(part))
            for part in [index, *key_tables(index.keyed_items(), options)]
        ]
        return pa.table(
            {
                "block": [block["block"][0].as_py()] * len(parts),
                "part": range(len(parts)),
                "data": parts,
            }
        )

    spark = blocks_df.sparkSession
    index_path = new_scratch_path(spark, "item-index")
    grouped = blocks_df.repartition(get_shuffle_partitions(spark), "block").groupBy(
        "block"
    )
    grouped.applyInArrow(
        build_index, "block long, part long, data binary"
    ).write.parquet(index_path, partitionBy="block")
    non_empty_blocks = sorted(blocks_df.select("block").distinct().collect())
    return [
        spark.read.schema("part long, data binary").parquet(
            f"{index_path}/block={block}"
        )
        for (block,) in non_empty_blocks
    ]


def _deserialize_index(parts: pa.Table) -> tuple[ItemIndex, list[LshTable]]:
    (ids, items, keyed, phrases), *tables = (
        pickle.loads(data.as_buffer()) for data in parts.sort_by("part")["data"]
    )
    index = ItemIndex(ids, HashedTexts(*items), keyed, PhraseIndex(*phrases))
    return index, [
        LshTable(Repetition(*repetition), *arrays) for repetition, *arrays in tables
    ]


def _mounted_files(df: DataFrame) -> list[str]:
    """Return the local paths of the input files, or an empty list if tasks can only read them through Spark."""
    return [
        unquote(uri.path)
        for uri in map(urlsplit, df.inputFiles())
        if uri.scheme == "file"
    ]


def _find_block_matches(
    texts_df: DataFrame, index_df: DataFrame, options: MatchOptions
) -> DataFrame:
    """Match the texts against one stored index. Tasks read its files directly if possible; otherwise it is broadcast."""
    paths = _mounted_files(index_df)
    broadcast_index = (
        None
        if paths
        else texts_df.sparkSession.sparkContext.broadcast(index_df.toArrow())
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_tables = (pq.ParquetFile(path).read(use_threads=False) for path in paths)
        index, tables = _deserialize_index(
            broadcast_index.value if broadcast_index else pa.concat_tables(file_tables)
        )
        return index.search(batches, tables, options)

    matches_df = materialize(
        texts_df.mapInArrow(search_partition, from_arrow_schema(MATCH_SCHEMA))
    )
    if broadcast_index:
        broadcast_index.unpersist()
    return matches_df
