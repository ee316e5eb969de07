import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.near_duplicates import (
    JoinOptions,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.shingles import ShingleSets
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(ids), min(ids) == doc_id)
        for doc_id, ids in groups.items()
    }


@given(st.lists(st.none() | st.text("aAbÄä \t\n\v\xa0\0", max_size=30), min_size=1))
def test_shingle_set_sizes_and_jaccard_similarity_are_exact(texts):
    expected = list(map(shingles, texts))
    assert ShingleSets.of(pa.array(texts, pa.string()), 5).sizes.tolist() == list(
        map(len, expected)
    )
    if non_blank := [text for text in texts if shingles(text)]:
        similar = [
            [2 * len(a & b) >= len(a | b) for a in map(shingles, non_blank)]
            for b in map(shingles, non_blank)
        ]
        assert ShingleSets.of(pa.array(non_blank), 5).similar(50).tolist() == similar


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    rng = random.Random(3)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    chain = words(rng, 200)
    long_text = random_text(rng, 200_000)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "Ärger",
        "ärger",
        long_text,
        f"{long_text} and more",
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 10)]
    actual = collect_by_id(find_near_duplicate_groups(make_documents_df(spark, texts)))
    assert [actual[doc_id].component_id for doc_id in range(15)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        13,
    ]
    assert actual == brute_force(dict(enumerate(texts)))


@pytest.mark.parametrize("max_depth", [1, 3])
def test_oversized_nodes_do_not_lose_matches(spark, max_depth):
    rng = random.Random(4)
    original = words(rng, 120)
    shared_passage = random_text(rng, 60)
    texts = [" ".join(original)] * 100
    for _ in range(150):
        changed_positions = set(rng.sample(range(120), rng.randint(1, 6)))
        texts.append(
            " ".join(
                word * 2 if pos in changed_positions else word
                for pos, word in enumerate(original)
            )
        )
    for _ in range(50):
        base_text = f"{shared_passage} {random_text(rng, 30)}"
        texts += [base_text, f"{base_text} {random_text(rng, rng.randint(24, 32))}"]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), JoinOptions(block_docs=4, max_depth=max_depth)
    )
    assert collect_by_id(groups_df) == brute_force(dict(enumerate(texts)))


def test_higher_recall_requires_more_trees():
    assert [JoinOptions(recall=recall).trees for recall in (0.5, 0.99, 0.999)] == [
        1,
        3,
        5,
    ]
    assert JoinOptions(percent=100).trees == 1


def test_filter_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark, [(7, "a b"), (7, "a b"), (8, "A B"), (None, "c"), (9, None), (10, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.select("doc_id", "kept").collect()) == [
        (7, "kept"),
        (9, "kept"),
        (10, "kept"),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    assert collect_by_id(near_duplicates(spark, sample_dir)) == brute_force(
        read_sample_texts(sample_dir)
    )
