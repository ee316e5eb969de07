"""All credentials in this file are fake test data and are not valid anywhere."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.crf import OUTSIDE, Crf
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.secret_examples import (
    CREDENTIAL_TEMPLATES,
    HARD_NEGATIVE_TEMPLATES,
    fill_template,
    generate_labelled_examples,
)
from tallyhouse.llm.secret_scan import find_secrets, scan_secrets, train_tagger
from tests.llm.support import collect_by_id, make_documents_df, read_sample_texts

BOUNDS = np.array([0, 4, 4, 5, 10])
FRAGMENTS = [
    "token",
    "API_KEY",
    "paßword",
    "ſecret",
    *" :=\"'é\n",
    "abc",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(
        generate_labelled_examples(
            read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
        )
    )


def reference_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.IGNORECASE | re.ASCII,
    )
    return [
        *(("assign", *match.span()) for match in assignments if len(match[2]) >= 6),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]


def random_field(seed):
    rng = np.random.default_rng(seed)
    return Crf(2 * rng.normal(size=(8, 2)) - 1, rng.normal(size=(3, 3))), rng.integers(
        8, size=(2, 10)
    )


def path_scores(model, features, start, end):
    emissions = model.scores(features)
    return {
        path: emissions[range(start, end), path].sum()
        + model.transitions[(OUTSIDE, *path), (*path, OUTSIDE)].sum()
        for path in product(range(3), repeat=end - start)
    }


def test_viterbi_finds_highest_scoring_path():
    for model, features in map(random_field, range(60)):
        all_scores = [
            path_scores(model, features, start, end)
            for start, end in pairwise(np.unique(BOUNDS))
        ]
        assert model.decode(features, BOUNDS).tolist() == [
            tag for scores in all_scores for tag in max(scores, key=scores.get)
        ]


def test_gradients_match_finite_differences():
    (model, features), tags = random_field(0), np.array([0, 1, 2, 0, 1, 0, 0, 1, 2, 2])

    def log_likelihood():
        total = 0
        for start, end in pairwise(np.unique(BOUNDS)):
            scores = path_scores(model, features, start, end)
            total += scores[tuple(tags[start:end])] - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    baseline = log_likelihood()
    gradients = model.gradients(features, BOUNDS, tags)
    for params, gradient in zip(
        (model.weights, model.transitions), gradients, strict=True
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_training_labels_exclude_key_name(spark):
    examples = generate_labelled_examples(
        make_documents_df(spark, [(1, "secret=abcdef")]), sample_docs=200
    )
    labelled = {text[start:end] for text, spans in examples for _, start, end in spans}
    assert "abcdef" in labelled and "secret=abcdef" not in labelled


def test_held_out_accuracy(tagger, sample_dir):
    rng = random.Random(11)
    clean_texts = [
        text
        for doc_id, text in read_sample_texts(sample_dir).items()
        if doc_id % 2 and not reference_spans(text)
    ]
    unseen_templates = (
        "«npm_<mixed 36>»",
        "X-Auth-Key: «<mixed 37>»",
        "mysql://<word 5>:«<caps 1><mixed 12><digit 1>»@db/x",
    )
    for templates, min_recall in (
        (CREDENTIAL_TEMPLATES, 0.95),
        (unseen_templates, 0.85),
    ):
        recalls = []
        for template in rng.choices(templates, k=200):
            prefix, secret, suffix = re.split(
                "[«»]",
                f"{rng.choice(clean_texts)} {fill_template(template, rng)} {clean_texts[0]}",
            )
            (spans,) = find_secrets(pa.array([prefix + secret + suffix]), tagger)
            flagged = {pos for span in spans for pos in range(span.start, span.end)}
            recalls.append(
                len(flagged.intersection(range(len(prefix), len(prefix + secret))))
                / len(secret)
            )
        assert np.mean(recalls) >= min_recall
    hard_negatives = [
        f"{text} {fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)} {text}"
        for text in clean_texts
    ]
    assert sum(map(bool, find_secrets(pa.array(clean_texts), tagger))) <= 0.002 * len(
        clean_texts
    )
    assert sum(map(bool, find_secrets(pa.array(hard_negatives), tagger))) <= 0.02 * len(
        hard_negatives
    )


def test_edge_case_rows(spark, tagger):
    secret = "q7Zk2Lw9Xv4Bn8Rt1Ys6Md3Fh5Jc0Pa"
    filler = "é😀 word " * 200_000
    text = f"{filler}Authorization: Bearer {secret} more"
    rows = [(1, None), (2, ""), (3, "!?"), (4, text), (None, "secret=abcdef"), (2, "")]
    actual = scan_secrets(make_documents_df(spark, rows), tagger).collect()
    assert sorted(actual, key=lambda row: row.doc_id or 0) == [
        (None, [("assign", 0, 13)]),
        (1, []),
        (2, []),
        (2, []),
        (3, []),
        (4, [("crf", text.index(secret), text.index(secret) + len(secret))]),
    ]


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        scan_secrets(
            docs_df, train_tagger(generate_labelled_examples(docs_df, sample_docs=50))
        ).collect()
        == []
    )
