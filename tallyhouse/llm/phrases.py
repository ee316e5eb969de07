"""Exact multi-phrase search that ignores case and punctuation.

Phrases match on *token* boundaries. A token is a word, or a single character in scripts written without spaces.
For example, "cat" does not match "concatenate", but a Chinese phrase can match in the middle of a clause.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    TextBuffer,
    build_byte_mask,
    mix64,
    concat_ranges,
    pad_segments,
)

UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Underscores separate tokens within a word.
WORD_BYTES = build_byte_mask(
    value for value in range(256) if ALPHANUMERIC[value] or value == ord("_")
)


@dataclass(frozen=True)
class PhraseIndex:
    """A hashed trie of sorted phrase hashes (``keys``), their source ``rows`` and prefix hashes (``beginnings``)."""

    keys: np.ndarray
    rows: np.ndarray
    beginnings: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, rows: np.ndarray) -> PhraseIndex:
        """Build an index from the given ``rows`` of a column, skipping texts with no letters or digits."""
        tokens, positions, _ = _tokenize(column.take(rows))
        keys = np.zeros(len(rows), np.uint64)
        prefix_keys = [np.empty(0, np.uint64)]
        active = non_empty = np.flatnonzero(tokens[positions])
        while len(active):
            keys[active] = mix64(keys[active] + tokens[positions[active]])
            prefix_keys.append(keys[active])
            positions[active] += 1
            active = active[tokens[positions[active]] != 0]
        order = non_empty[np.argsort(keys[non_empty])]
        return cls(keys[order], rows[order], np.unique(np.concatenate(prefix_keys)))

    def find(self, column: pa.Array) -> np.ndarray:
        """Return matches as rows of (text index, phrase row, word index where the first occurrence starts)."""
        matches = [np.empty((0, 3), np.int64)]
        if not len(self.keys):
            return matches[0]
        tokens, text_starts, word_indices = _tokenize(column)
        match_starts, depth = np.flatnonzero(tokens), 0
        keys = np.zeros(len(match_starts), np.uint64)
        while len(match_starts):
            keys = mix64(keys + tokens[match_starts + depth])
            depth = depth + 1
            hits = np.flatnonzero(_isin_sorted(keys, self.keys))
            if len(hits):
                text_idx = text_starts.searchsorted(match_starts[hits], "right") - 1
                key_idx = self.keys.searchsorted(keys[hits])
                first_hits = np.unique(
                    text_idx * len(self.keys) + key_idx, return_index=True
                )[1]
                hits = hits[first_hits]
                text_idx = text_idx[first_hits]
                key_idx = key_idx[first_hits]
                counts = self.keys.searchsorted(keys[hits], "right") - key_idx
                start_words = word_indices[match_starts[hits]].repeat(counts)
                matches.append(
                    np.column_stack(
                        [
                            text_idx.repeat(counts),
                            self.rows[concat_ranges(key_idx, counts)],
                            start_words,
                        ]
                    )
                )
            can_extend = _isin_sorted(keys, self.beginnings) & (
                tokens[match_starts + depth] != 0
            )
            match_starts = match_starts[can_extend]
            keys = keys[can_extend]
        return np.concatenate(matches)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes with a 0 sentinel after each text, text start offsets, and each token's word index."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), r"_|[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = TextBuffer.of(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPTS, r"_\0_")
    )
    tokens = texts.words(ALPHANUMERIC)
    words = texts.words(WORD_BYTES)
    word_indices = (
        words.starts.searchsorted(tokens.starts, "right")
        - 1
        - words.bounds[:-1].repeat(np.diff(tokens.bounds))
    )
    hashes = mix64(texts.hashes(tokens.starts, tokens.ends)) | 1
    return (
        *pad_segments(hashes, tokens.bounds, 1),
        pad_segments(word_indices, tokens.bounds, 1)[0],
    )
