"""Detect credentials in text using pattern rules and a conditional random field (CRF).

A token is a run of letters and digits. The CRF assigns each token a BIO tag (begin, inside or outside a secret) based
on its shape, the surrounding words and punctuation, and document-level features. This catches secrets that no rule
matches, such as a password in a connection string or the body of a private key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN,
    LOW_BYTE_MASKS,
    MIX_FIRST,
    TextBuffer,
    WordSpans,
    chunk_batches,
)
from tallyhouse.llm.crf import BEGIN, FEATURE_BITS, INSIDE, OUTSIDE, Crf
from tallyhouse.llm.secret_examples import Example
from tallyhouse.llm.secret_rules import RULES, Span, rule_spans

CRF_KIND = "crf"
SECRET_KINDS = [*RULES, CRF_KIND]
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": SPANS_TYPE})

# A token's shape feature has one bit per character class, set if the token contains that class.
CHARACTER_CLASSES = (
    b"0123456789",
    b"abcdef",
    b"ghijklmnopqrstuvwxyz",
    bytes(range(65, 91)),
    bytes(range(128, 256)),
)
CLASS_BITS = bytes(
    sum((byte in members) << bit for bit, members in enumerate(CHARACTER_CLASSES))
    for byte in range(256)
)
DIGIT_OR_UPPER_MASK = 0b1001
LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 7, 11, 15, 19, 23, 31, 47], np.arange(49)
).astype(np.uint64)


def train_tagger(examples: Sequence[Example]) -> Crf:
    """Train the CRF on a bounded list of texts with labelled secret spans, e.g. from ``generate_labelled_examples``."""
    texts = TextBuffer.of(pa.array([text for text, _ in examples]))
    words = texts.words(ALPHANUMERIC)
    tags = np.full(len(words.starts), OUTSIDE)
    for text_offset, (text, spans) in zip(texts.starts, examples, strict=True):
        for _, start, end in spans:
            token_start = np.searchsorted(
                words.ends, text_offset + len(text[:start].encode()), "right"
            )
            token_end = np.searchsorted(
                words.starts, text_offset + len(text[:end].encode())
            )
            tags[token_start:token_end] = INSIDE
            tags[token_start:token_end][:1] = BEGIN
    return Crf.fit(_extract_features(texts, words), words.bounds, tags)


def scan_secrets(docs_df: DataFrame, tagger: Crf) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and secret ``spans``, sorted by start and kind.

    A span's kind is the rule that matched, or ``crf`` for a tagged span not contained in any rule span. Null or
    empty texts have no spans. Rows are scanned independently, so null and duplicate ids pass through.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            spans = find_secrets(chunk["text"], Crf(*model_broadcast.value))
            yield pa.record_batch(
                [chunk["doc_id"], pa.array(spans, SPANS_TYPE)], SCAN_SCHEMA
            )

    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        scan_partition, from_arrow_schema(SCAN_SCHEMA)
    )


def find_secrets(column: pa.Array, tagger: Crf) -> list[list[Span]]:
    """Return the secret spans for each text in an Arrow column."""
    texts = TextBuffer.of(column)
    spans_by_row = rule_spans(column)
    words = texts.words(ALPHANUMERIC)
    tags = tagger.decode(_extract_features(texts, words), words.bounds)
    for row, crf_spans in _tags_to_spans(texts, words, tags):
        rule_ranges = sorted(span[1:] for span in spans_by_row[row])
        max_rule_ends = np.maximum.accumulate([0, *(end for _, end in rule_ranges)])
        n_preceding = np.searchsorted(
            [start for start, _ in rule_ranges],
            [span.start for span in crf_spans],
            "right",
        )
        spans_by_row[row] += [
            span
            for span, end in zip(crf_spans, max_rule_ends[n_preceding], strict=True)
            if span.end > end
        ]
    return [
        sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def _tags_to_spans(
    texts: TextBuffer, words: WordSpans, tags: np.ndarray
) -> Iterator[tuple[int, list[Span]]]:
    continues_span = np.append((tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False)
    continues_span[words.bounds] = False
    starts = words.starts[(tags != OUTSIDE) & ~continues_span[:-1]]
    ends = words.ends[(tags != OUTSIDE) & ~continues_span[1:]]
    rows = texts.rows_at(starts)
    byte_offsets = np.column_stack([starts, ends])
    for row in np.unique(rows).tolist():
        byte_ranges = pairwise(
            [texts.starts[row], *byte_offsets[rows == row].ravel().tolist()]
        )
        char_offsets = list(
            accumulate(len(texts.raw[start:end].decode()) for start, end in byte_ranges)
        )
        yield row, [
            Span(CRF_KIND, start, end)
            for start, end in zip(char_offsets[::2], char_offsets[1::2], strict=True)
        ]


def _extract_features(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Return hashed features for all tokens, one row per feature template. Features never cross text boundaries."""
    token_counts = np.diff(words.bounds)
    first_tokens = words.bounds[:-1][token_counts > 0]
    last_tokens = words.bounds[1:][token_counts > 0] - 1

    def lag(values: np.ndarray, fill_value: np.ndarray | int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = fill_value
        return shifted

    def lead(values: np.ndarray, fill_value: np.ndarray | int = 0) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = fill_value
        return shifted

    def pack_prefix(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack up to the first seven lowercased bytes of each range into an integer."""
        return lowercase_octets[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 7)]

    def cross(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * MIX_FIRST + right

    lowercase_octets = TextBuffer(texts.raw.lower(), texts.starts, texts.ends).octets()
    word, (char_classes, shape) = pack_prefix(
        words.starts, words.ends
    ), _extract_shape_features(texts, words)
    sep_before = pack_prefix(
        lag(words.ends, texts.starts[token_counts > 0]), words.starts
    )
    sep_after = lead(
        sep_before, pack_prefix(words.ends[last_tokens], texts.ends[token_counts > 0])
    )
    doc_features = np.repeat(
        _extract_document_features(texts, token_counts), token_counts
    )
    templates = (
        *(shape, char_classes, lag(shape), lead(shape)),
        *(word, lag(word), lag(lag(word)), lead(word)),
        *(sep_before, sep_after, cross(lag(word), sep_before), cross(word, sep_after)),
        *(
            cross(cross(sep_before, sep_after), char_classes),
            cross(doc_features, char_classes),
            np.zeros_like(word),
        ),
    )
    hashed_features = (
        (values + np.uint64(template_id << 56)) * GOLDEN >> (64 - FEATURE_BITS)
        for template_id, values in enumerate(templates)
    )
    return np.array([indices.view(np.int64) for indices in hashed_features])


def _extract_shape_features(
    texts: TextBuffer, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each token's character classes and case/digit transition rate, without and with its length bucket."""
    bits = np.frombuffer(texts.raw.translate(CLASS_BITS), np.uint8)
    lengths = words.ends - words.starts
    transitions = np.flatnonzero(
        ((bits[1:] ^ bits[:-1]) & DIGIT_OR_UPPER_MASK > 0)
        & (bits[1:] > 0)
        & (bits[:-1] > 0)
    )
    n_transitions = np.bincount(
        np.searchsorted(words.starts, transitions, "right") - 1, minlength=len(lengths)
    )
    rate_bucket = np.where(
        n_transitions > 1, 1 + np.minimum(6 * n_transitions // lengths, 2), 0
    ).astype(np.uint64)
    char_classes = np.bitwise_or.reduceat(bits, words.starts) | rate_bucket << 5
    return char_classes, char_classes | LENGTH_BUCKETS.take(lengths, mode="clip") << 7


def _extract_document_features(
    texts: TextBuffer, token_counts: np.ndarray
) -> np.ndarray:
    """Encode each text's density of assignment operators and whether it has short lines or a PEM header."""
    features = []
    for start, end, n_tokens in zip(
        texts.starts.tolist(), texts.ends.tolist(), token_counts.tolist(), strict=True
    ):
        text = texts.raw[start:end]
        n_assignments = text.count(b"=") + text.count(b":")
        n_lines = text.count(b"\n") + 1
        features.append(
            (n_assignments > 0)
            + (10 * n_assignments > n_tokens)
            + 4 * (n_tokens < 6 * n_lines)
            + 8 * (b"-----BEGIN" in text)
        )
    return np.array(features, np.uint64)
