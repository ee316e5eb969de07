import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import GOLDEN, MIX_FIRST
from tallyhouse.llm.fingerprints import (
    Syncmers,
    fingerprint_texts,
    likeness,
    match_fingerprints,
)
from tests.llm.support import collect_by_id, make_documents_df, random_text


def anchors(*texts, syncmers=Syncmers()):
    return syncmers.anchors(pa.array(texts, pa.string()))


def reference_syncmers(text, k, s):
    data = (text or "").encode()
    smers = (
        int.from_bytes(data[i : i + s], "little") for i in range(len(data) - s + 1)
    )
    hashes = [(smer ^ int(GOLDEN)) * int(MIX_FIRST) % 2**64 >> 32 for smer in smers]
    return [
        i
        for i in range(len(data) - k + 1)
        if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
    ]


@given(
    st.lists(st.none() | st.text("abé\n", max_size=60), min_size=1),
    st.integers(1, 8),
    st.integers(1, 12),
)
def test_anchors_match_closed_syncmers_regardless_of_adjacent_rows(texts, s, k_minus_s):
    syncmers = Syncmers(s + k_minus_s, s)
    for text, actual in zip(texts, anchors(*texts, syncmers=syncmers), strict=True):
        assert np.cumsum(actual["gap"]).tolist() == (
            reference_syncmers(text, s + k_minus_s, s) or [0]
        )
        assert actual.tobytes() == anchors(text, syncmers=syncmers)[0].tobytes()
        assert likeness(actual, actual) == 1


def test_anchors_are_context_free_and_evenly_spaced():
    rng = random.Random(13)
    passage = random_text(rng, 20_000)
    standalone, embedded = anchors(
        passage, f"{random_text(rng, 50)}{passage}{random_text(rng, 50)}"
    )
    assert standalone[1:].tobytes() in embedded.tobytes()
    assert standalone["gap"].max() <= 32 - 6
    assert len(passage) / len(standalone) == pytest.approx(13.5, rel=0.05)


def test_similarity_reflects_overlap_regardless_of_position():
    rng = random.Random(14)
    first, second, third = (random_text(rng, 1000) for _ in range(3))
    reference, *candidates = anchors(
        first + second, second + first, third + first, third
    )
    assert [
        likeness(reference, candidate) for candidate in candidates
    ] == pytest.approx([1, 0.5, 0], abs=0.03)
    assert likeness(*anchors("a" * 400_000, "a" * 200_000)) == pytest.approx(
        2 / 3, abs=0.001
    )


def test_stored_fingerprints_locate_shared_passage(spark):
    rng = random.Random(15)
    passage = random_text(rng, 300)[:1000]
    prefix = random_text(rng, 100)[:300]
    other_prefix = random_text(rng, 100)[:100]
    pairs_df = spark.createDataFrame(
        [(1, prefix + passage, other_prefix + passage)],
        "doc_id long, text string, other string",
    )
    result_df = fingerprint_texts(pairs_df, against=["other"]).select(
        "near_other",
        match_fingerprints(F.col("fingerprint"), F.col("other_fingerprint")).alias(
            "match"
        ),
        match_fingerprints(F.col("fingerprint"), F.lit(None).cast("string")).alias(
            "nothing"
        ),
    )
    ((similarity, match, null_match),) = result_df.collect()
    ((start, other_start, length),) = match.passages
    assert (match.likeness, start - other_start, null_match) == (similarity, 200, None)
    assert 300 <= start <= 326 and 948 <= length <= 1000


def test_handles_null_empty_long_and_duplicate_texts(spark):
    long_text = random_text(random.Random(16), 400_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "x"),
            (4, long_text),
            (5, long_text[:-30] + "?" * 60),
            (None, long_text),
        ],
    )
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(fingerprint_texts(docs_df)).items()
    }
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[4] == fingerprints[None] != fingerprints[5]
    assert (
        fingerprint_texts(make_documents_df(spark, [(1, "x"), (1, "x")])).collect()
        == [(1, fingerprints[3])] * 2
    )
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []
