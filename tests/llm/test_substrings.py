import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.arrays import find_true_runs
from tallyhouse.llm.deep_shallow import common_prefix_length, deep_shallow_sort
from tallyhouse.llm.queries import repeated_substrings
from tallyhouse.llm.substrings import remove_repeated_substrings
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
)


def brute_force(texts, length):
    """Return each document's removed spans and remaining bytes by counting every ``length``-byte sliding window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    expected = {}
    for doc_id, text in encoded.items():
        removed_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                removed_mask[start : start + length] = True
        spans = list(
            zip(
                *(bounds.tolist() for bounds in find_true_runs(removed_mask)),
                strict=True,
            )
        )
        expected[doc_id] = spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
    return expected


def collect_results(df):
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


@given(
    st.lists(st.tuples(st.integers(0, 40), st.text("ab\0", max_size=6)), min_size=1),
    st.sampled_from([0, 8, 24]),
)
def test_deep_shallow_sort_matches_lexicographic_byte_order(parts, shallow_depth):
    suffixes = [b"a" * run_length + tail.encode() for run_length, tail in parts]
    order = deep_shallow_sort(suffixes, list(range(len(suffixes))), shallow_depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)
    assert common_prefix_length(suffixes[0], suffixes[-1]) == len(
        os.path.commonprefix([suffixes[0], suffixes[-1]])
    )


@pytest.mark.parametrize("length", [1, 13])
def test_oversized_buckets_do_not_lose_repeats(spark, length):
    rng = random.Random(length)
    texts = dict(
        enumerate("".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60))
    ) | {60: "xyz"}
    result_df = remove_repeated_substrings(
        make_documents_df(spark, texts.items()),
        length,
        bucket_suffixes=12 if length > 1 else 100,
    )
    assert collect_results(result_df) == brute_force(texts, length)


def test_length_threshold_frequent_passages_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, hot_passage, line = (
        random_text(rng, 200)[:size] for size in (400, 399, 600, 300)
    )
    contexts = [random_text(rng, 30) for _ in range(40)]
    long_text = random_text(rng, 100_000)
    texts = [
        None,
        "",
        "x",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        below_threshold[:200],
        below_threshold[200:] + "6",
    ]
    texts += [
        "é" * 200,
        "ü" * 201,
        "z" * 300_000,
        "abc" * 500,
        f"{long_text} {long_text[1000:1500]}",
        f"ä{hot_passage[::-1]}",
        f"Ĥ{hot_passage[::-1]}",
    ]
    texts += [
        f"{random_text(rng, 40)}{hot_passage}{random_text(rng, 40)}" for _ in range(40)
    ]
    texts += [f"{rng.choice(contexts)}{line}{rng.choice(contexts)}" for _ in range(60)]
    actual = collect_results(
        remove_repeated_substrings(make_documents_df(spark, texts), bucket_suffixes=16)
    )
    assert actual[3] == ([(1, 401)], b"12")
    assert actual[5][0] == []
    assert actual == brute_force(dict(enumerate(texts)), 400)


def test_drops_null_ids_and_deduplicates_by_id_before_matching(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "abcdef"),
        (2, "aaaaaaaa"),
        (2, "uvwxyz"),
    ]
    assert collect_results(
        remove_repeated_substrings(make_documents_df(spark, rows), 4)
    ) == {1: ([], b"abcdef"), 2: ([], b"uvwxyz")}


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = {
        doc_id: (
            doc_id,
            (size := len(texts[doc_id].encode())),
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force(texts, 400).items()
    }
    assert collect_by_id(repeated_substrings(spark, sample_dir)) == expected
