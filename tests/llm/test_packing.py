import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import TextBuffer
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_sequences,
    reduce_by_dominance,
)
from tallyhouse.llm.queries import packed_documents
from tallyhouse.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    extract_byte_ranks,
    tokenize_documents,
)
from tests.llm.support import make_documents_df, random_text, read_sample_texts

CAPACITY = 30
FRAGMENTS = [
    *" \n\t\xa0 \x1f.,'!é×÷ßЖ😀",
    "  ",
    "the",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
]


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name):
    tokenizer_json = tokenizer(name).to_str()
    ranks = extract_byte_ranks(tokenizer_json)
    assert bool(ranks) == (name == DEFAULT_TOKENIZER)
    return Encoder(tokenizer_json, ranks, 0)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def length_histogram(lengths):
    return np.bincount(np.array(lengths, np.int64), minlength=CAPACITY + 1)


def brute_force_min_sequences(counts):
    """Return the minimum number of sequences needed, found by exhaustive search over all packings."""

    @cache
    def min_bins(lengths, residuals):
        if not lengths:
            return len(residuals)
        choices = [
            (*residuals[:i], free - lengths[-1], *residuals[i + 1 :])
            for i, free in enumerate((*residuals, CAPACITY))
        ]
        return min(
            min_bins(lengths[:-1], tuple(sorted(choice)))
            for choice in choices
            if min(choice) >= 0
        )

    return min_bins(tuple(np.repeat(np.arange(len(counts)), counts).tolist()), ())


def best_fit_loads(counts):
    loads = []
    for length in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def check_sequence_loads(placements, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the load per sequence."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
        assert loads[sequence_id] <= capacity
    return loads


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.sampled_from([DEFAULT_TOKENIZER, "word_bpe_49k.json"]),
)
def test_per_word_encoding_matches_full_text_encoding(texts, name):
    ids, sizes = encoder(name).encode(TextBuffer.of(pa.array(texts, pa.string())))
    actual = np.split(np.frombuffer(ids, "<u4"), np.cumsum(sizes))[:-1]
    assert [token_ids.tolist() for token_ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(7), set()
    for _ in range(1500):
        counts = length_histogram(
            [rng.randint(rng.choice([1, 7]), rng.choice([16, 30])) for _ in range(9)]
        )
        optimum, fixed_patterns = brute_force_min_sequences(counts), list(
            reduce_by_dominance(counts)
        )
        assert (
            sum(repeats for _, repeats in fixed_patterns)
            + brute_force_min_sequences(counts)
            == optimum
        )
        pattern_sizes |= {len(lengths) for lengths, _ in fixed_patterns}
    assert pattern_sizes == {1, 2, 3}


@given(st.lists(st.integers(1, CAPACITY), max_size=40), st.integers(1, 5))
def test_plan_packs_remaining_pieces_with_best_fit_decreasing(lengths, copies):
    counts = length_histogram(lengths * copies)
    slots, num_fixed = plan_sequences(counts)
    placements = [
        (
            slot.first + sequence_index,
            slot.offset + copy_index * slot.length,
            slot.length,
        )
        for slot in slots
        for sequence_index in range(slot.sequences)
        for copy_index in range(slot.copies)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths * copies)
    assert sum(repeats for _, repeats in reduce_by_dominance(counts)) == num_fixed
    loads = check_sequence_loads(placements, CAPACITY)
    assert sorted(
        load for sequence_id, load in loads.items() if sequence_id >= num_fixed
    ) == best_fit_loads(counts)


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    counts = np.append(
        0,
        np.random.default_rng(0).integers(10**9, size=2048) // np.arange(1, 2049) * 500,
    )
    slots, _ = plan_sequences(counts)
    assert len(slots) < 20_000
    assert (
        max(slot.first + slot.sequences for slot in slots)
        < 1.001 * (counts @ np.arange(2049)) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(8)
    texts = {
        1: None,
        2: "",
        3: " a" * 63,
        4: " a" * 64,
        5: " a" * 127,
        6: random_text(rng, 30_000),
        7: "é" * 5000,
    }
    texts |= {doc_id: random_text(rng, rng.randrange(30)) for doc_id in range(8, 80)}
    docs_df = make_documents_df(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    packed_df = pack_pieces(
        tokenize_documents(docs_df, max_tokens=64).selectExpr(
            "*", "0 AS offset", "1 AS serial", "2 AS row"
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    ids = defaultdict(list)
    lengths = defaultdict(list)
    for piece in pieces:
        assert (piece.start, piece.piece) == (
            len(ids[piece.doc_id]),
            len(lengths[piece.doc_id]),
        )
        ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        lengths[piece.doc_id].append(piece.length)
    assert ids == {doc_id: reference_token_ids(text) for doc_id, text in texts.items()}
    assert [lengths[doc_id] for doc_id in range(1, 6)] == [
        [1],
        [1],
        [64],
        [1, 64],
        [64, 64],
    ]
    assert (
        check_sequence_loads(
            [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
        ).keys()
        == sequences.keys()
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)


def test_empty_input(spark):
    assert pack_pieces(tokenize_documents(make_documents_df(spark, []))).collect() == []


def test_query_matches_reference_token_ids_with_minimal_padding(spark, sample_dir):
    ids = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    pieces = packed_documents(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert (
        len(
            check_sequence_loads(
                [(piece.sequence_id, piece.offset, piece.length) for piece in pieces],
                2048,
            )
        )
        <= total_tokens / 2048 + 2
    )
