"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding followed by bit sampling.

Based on Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit distance in the low
distance regime" (2016). The embedding is a random walk: each step emits the current word, then advances or stays based
on a random bit determined by that word and the step. Two walks misaligned by an edit quickly resynchronize, so their
outputs have a small Hamming distance and are likely to match at a few sampled positions.

The random bits repeat every ``PERIOD`` steps. A *band* of a window's embedding, starting at a multiple of the period,
is therefore a prefix of the embedding of a later window. One walk from each word of a document thus covers every band
of every window of any size, while an indexed item is embedded in full and gets one key per band.

Words are represented as odd 64-bit hashes, and 0 is the padding after each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import GOLDEN

PERIOD = 8
BAND_STEPS = 32
SAMPLE_FRACTION = 0.6
# A key is complete once it has sampled this many distinct word positions from its band.
KEY_WORDS = 5
PARTIAL, COMPLETE = 1, 2


@dataclass(frozen=True)
class Repetition:
    """One random embedding and its sampled steps. ``bits`` holds the index of the bit that advances the walk at each step."""

    bits: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, seed: int) -> Repetition:
        """Draw the random parameters. One step per period uses bit 0, which is set in every word, so walks never stall."""
        rng = np.random.default_rng(seed)
        bits = rng.permutation(
            [0, *rng.choice(np.arange(1, 64), PERIOD - 1, replace=False)]
        )
        return cls(
            bits.astype(np.uint64),
            np.append(True, rng.random(BAND_STEPS - 1) < SAMPLE_FRACTION),
        )

    def moves(self, words: np.ndarray, step: int) -> np.ndarray:
        """Return 1 for each word at which the walk advances on this step, and 0 otherwise."""
        return (words >> self.bits[step % PERIOD] & 1).view(np.int64)

    def band_starts(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the texts that begin at ``starts`` and return the word position at which each band starts."""
        next_band_start = np.arange(len(words))
        for step in range(PERIOD):
            next_band_start += self.moves(words[next_band_start], step)
        bands = [starts]
        while len(bands[-1]):
            positions = next_band_start[bands[-1]]
            bands.append(positions[words[positions] != 0])
        return np.concatenate(bands)


@dataclass(frozen=True)
class LshTable:
    """An LSH index for one repetition, with the items' sorted ``keys`` and their band start positions in ``places``.

    ``marks`` is a prefilter indexed by a key's top bits that flags possible complete keys and key prefixes. A walk
    over a document terminates early once its key is neither, usually at the first or second word.
    """

    repetition: Repetition
    keys: np.ndarray
    places: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(
        cls, repetition: Repetition, words: np.ndarray, starts: np.ndarray
    ) -> LshTable:
        """Index each band of the items at ``starts``, skipping bands whose item ends before the key is complete."""
        origins = repetition.band_starts(words, starts)
        positions = origins.copy()
        last_sampled = origins - 1
        keys = np.zeros(len(origins), np.uint64)
        word_counts = np.zeros(len(origins), np.int64)
        prefixes = []
        for step, is_sampled in enumerate(repetition.sampled):
            current_words = words[positions]
            if is_sampled:
                active = (word_counts < KEY_WORDS) & (current_words != 0)
                keys = np.where(active, (keys + current_words) * GOLDEN, keys)
                word_counts = word_counts + (active & (positions != last_sampled))
                last_sampled = positions
                prefixes.append(np.where(active & (word_counts < KEY_WORDS), keys, 0))
            positions = positions + repetition.moves(current_words, step)
        is_complete = word_counts == KEY_WORDS
        prefix_keys = np.array(prefixes)[:, is_complete]
        keys, origins, order = (
            keys[is_complete],
            origins[is_complete],
            np.argsort(keys[is_complete]),
        )
        table = cls(
            repetition,
            keys[order],
            origins[order],
            np.zeros(128 << len(keys).bit_length(), np.uint8),
        )
        table.marks[table._slots(prefix_keys[prefix_keys != 0])] = PARTIAL
        table.marks[table._slots(keys)] |= COMPLETE
        return table

    def collisions(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Probe the index with a walk from every word, and yield start positions with their matching ``keys`` ranges."""
        origins = positions = np.arange(len(words))
        keys, current_words = np.uint64(0), words
        for step, is_sampled in enumerate(self.repetition.sampled):
            if is_sampled:
                keys = (keys + current_words) * GOLDEN
                flags = self.marks.take(self._slots(keys))
                if len(hits := np.flatnonzero(flags >= COMPLETE)):
                    yield origins[hits], *(
                        np.searchsorted(self.keys, keys[hits], side)
                        for side in ("left", "right")
                    )
                active = np.flatnonzero((flags & PARTIAL).view(bool))
                if not len(active):
                    return
                origins, positions, keys, current_words = (
                    values.take(active)
                    for values in (origins, positions, keys, current_words)
                )
            positions = positions + self.repetition.moves(current_words, step)
            current_words = words.take(positions)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (65 - len(self.marks).bit_length())).view(np.int64)
