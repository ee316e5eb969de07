import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.cgk import PERIOD, Repetition
from tallyhouse.llm.decontamination import (
    MatchOptions,
    find_benchmark_matches,
    drop_contaminated,
    substring_edit_distance,
)
from tallyhouse.llm.queries import benchmark_leaks
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    read_table_rows,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, window):
    row = [0] * (len(window) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, window_word in enumerate(window):
            row.append(
                min(
                    prev_row[j] + (item_word != window_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=100),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(item, window):
    assert substring_edit_distance(item, window) == reference_edit_distance(
        item, window
    )


def test_band_starts_match_reference_cgk_walk():
    word_hashes = np.append(mix64(np.arange(1, 200, dtype=np.uint64)) | 1, np.uint64(0))
    repetition = Repetition.draw(1)
    walk = [0]
    while word_hashes[walk[-1]]:
        walk.append(
            walk[-1]
            + (
                int(word_hashes[walk[-1]])
                >> int(repetition.bits[(len(walk) - 1) % PERIOD])
                & 1
            )
        )
    assert len(walk) < 3 * len(word_hashes)
    assert (
        repetition.band_starts(word_hashes, np.array([0])).tolist()
        == walk[:-1][::PERIOD]
    )


def test_high_recall_at_edit_limit_with_no_false_positives(spark):
    rng = random.Random(9)
    options = MatchOptions(excerpt_words=1000, block_bytes=12_000)
    items = [words(rng, rng.randint(8, 60)) for _ in range(100)]
    texts, expected_edits = [], {}
    for doc_id in range(800):
        item = items[doc_id % 100]
        edited_item = list(item)
        for _ in range(options.allowed_edits(len(item)) + (doc_id >= 600)):
            position, (num_deleted, num_inserted) = rng.randrange(
                len(edited_item)
            ), rng.choice([(1, 0), (0, 1), (1, 1)])
            edited_item[position : position + num_deleted] = words(rng, num_inserted)
        doc_words = [
            *words(rng, rng.randrange(20)),
            *edited_item,
            *words(rng, rng.randrange(20)),
        ]
        texts.append(" ".join(doc_words))
        if (
            distance := reference_edit_distance(item, doc_words)
        ) <= options.allowed_edits(len(item)):
            expected_edits[doc_id, doc_id % 100] = distance
    benchmark_df = spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = find_benchmark_matches(
        make_documents_df(spark, texts), benchmark_df, options
    ).collect()
    actual_edits = {(row.doc_id, row.item_id): row.edits for row in matches}
    assert actual_edits.items() <= expected_edits.items()
    assert len(actual_edits) >= 0.98 * len(expected_edits) > 580


@pytest.mark.parametrize("length", [8, 13])
def test_high_recall_for_minimum_length_excerpts(spark, length):
    rng = random.Random(11)
    items = [words(rng, 200) for _ in range(50)]
    starts = [rng.randrange(200 - length + 1) for _ in range(1000)]
    excerpts = [
        " ".join(items[doc_id % 50][start : start + length])
        for doc_id, start in enumerate(starts)
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{random_text(rng, 10)} {excerpt} {random_text(rng, 10)}"
            for excerpt in excerpts
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = collect_by_id(
        find_benchmark_matches(
            docs_df, benchmark_df, MatchOptions(excerpt_words=length)
        )
    )
    assert all(row.item_id == doc_id % 50 for doc_id, row in matches.items())
    assert len(matches) >= 990


@pytest.mark.parametrize(
    "options", [MatchOptions(min_words=4), MatchOptions(excerpt_words=4)]
)
def test_rejects_match_length_below_minimum(spark, options):
    with pytest.raises(ValueError, match="at least 5 words"):
        find_benchmark_matches(
            make_documents_df(spark, ["a b c d"]),
            spark.createDataFrame([], ITEMS_SCHEMA),
            options,
        )


def test_handles_case_punctuation_excerpts_and_edge_cases(spark):
    rng = random.Random(10)
    item = [*words(rng, 39), "über"]
    repetitive_text = "la " * 20
    text = " ".join(item)
    items = [
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, "too short to tell"),
        (None, repetitive_text),
        (5, "..."),
    ]
    rows = [
        (1, f"one two “{', '.join(item).upper()}”!"),
        (2, f"{random_text(rng, 300_000)}\n{text}"),
        (3, " ".join(item[10:23])),
        (4, " ".join(item[10:22])),
        (5, None),
        (6, ""),
        (7, "too short to tell"),
        (8, repetitive_text * 500),
        (3, " ".join(item[10:23])),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert sorted(
        find_benchmark_matches(docs_df, benchmark_df)
        .select("doc_id", "item_id", "edits")
        .collect()
    ) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 27),
        (7, 4, 0),
        (8, None, 0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(collect_by_id(clean_df)) == [4, 5, 6]


def test_finds_exact_matches_for_short_and_unsegmented_items(spark):
    # The questions are synthetic test data.
    clauses = "甲有三本书，乙有五本书，丙有两本书，丁没有书，甲给乙一本，乙给丙两本，丙给丁一本，谁的书最多"
    items = [
        "Who wrote it?",
        "cat",
        "这条河有多长，它流向哪里",
        "東京はどこですか",
        clauses,
        "?!",
        "who wrote it",
    ]
    texts = [
        "So: WHO, wrote_it! Who wrote it",
        "who wrote items to concatenate, and who wrote",
        "it was a cat",
        "你好，请问这条河有多长？它流向哪里呢",
        "すみません東京はどこですかと聞いた",
        f"已知{clauses}呢",
        "这条河有多宽，它流向哪里?!",
    ]
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts, 1),
        spark.createDataFrame([*enumerate(items)], ITEMS_SCHEMA),
    )
    assert sorted(
        matches_df.select(
            "doc_id", "item_id", "edits", "word_start", "verbatim_words"
        ).collect()
    ) == [
        (0, 0, 0, 1, 3),
        (0, 6, 0, 1, 3),
        (2, 1, 0, 3, 1),
        (3, 2, 0, 1, 2),
        (4, 3, 0, 0, 1),
        (5, 4, 0, 0, 8),
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_benchmark_index_is_built_on_executors(spark, monkeypatch, mounted):
    driver_pid = os.getpid()
    original_key_tables = decontamination.key_tables

    def executor_only_key_tables(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("Key tables were built outside a task.")
        return original_key_tables(*args)

    monkeypatch.setattr(decontamination, "key_tables", executor_only_key_tables)
    items = [random_text(random.Random(seed), 30) for seed in range(6)]
    docs_df = make_documents_df(spark, items)
    benchmark_df = spark.createDataFrame([*enumerate(items)], ITEMS_SCHEMA)
    if mounted:
        monkeypatch.setattr(
            type(docs_df), "toArrow", lambda _: pytest.fail("Items were collected.")
        )
    else:
        monkeypatch.setattr(decontamination, "_mounted_files", lambda _: [])
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, MatchOptions(block_bytes=600)
    )
    assert sorted(matches_df.select("doc_id", "item_id").collect()) == [
        (n, n) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d e f g h")]), (["a b c d e f g h"], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    assert drop_contaminated(
        make_documents_df(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).count() == len(texts)


def test_query_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(13)), strict=False))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_table_rows(sample_dir, "benchmark")
        )
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert any(expected.values())
    assert {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(benchmark_leaks(spark, sample_dir)).items()
    } == expected
