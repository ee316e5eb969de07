"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
)
from tallyhouse.llm.frames import select_valid_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks contain more duplicate words, which only need to be encoded once.
CHUNK_BYTES = 2 << 20
# An optional space, then Latin or Cyrillic letters: a single byte-level pre-tokenizer match in every Unicode version.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]{1,48}$"


def tokenize_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32). Only a
    document's first piece can be shorter than ``max_tokens``. Null or empty text yields just ``eos_id``. Rows with a
    null ``doc_id`` are dropped, and duplicate ids keep the maximum text.

    ``tokenizer_path`` is the path to a Hugging Face ``tokenizers`` file on the driver. It defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition, "ranks": extract_byte_ranks(definition)}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The encoder is expensive to build, so cache it in the broadcast value, which workers reuse across tasks.
        cache = tokenizer_broadcast.value
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            if "encoder" not in cache:
                cache["encoder"] = Encoder(cache["definition"], cache["ranks"], eos_id)
            yield _split_into_pieces(
                chunk["doc_id"],
                *cache["encoder"].encode(TextBuffer.of(chunk["text"])),
                max_tokens,
            )

    return select_valid_texts(docs_df).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def extract_byte_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(
            not re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config["added_tokens"]
        ),
    ]
    if not is_byte_level or "merges" not in model or any(unsupported_options):
        return None
    # Byte-level vocabularies store visible bytes as themselves and remap the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if any(
        model["vocab"][previous] > model["vocab"][current]
        for previous, current in pairwise(merged_tokens)
    ):
        return None
    tokens = [*(token for token in model["vocab"] if len(token) == 1), *merged_tokens]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class Encoder:
    """Encodes full texts into token ids.

    Given ranks from :func:`extract_byte_ranks`, texts are split at boundaries that no token can cross, and each
    distinct word in a chunk is encoded once. Plain words are encoded with ``tiktoken``, which produces the same ids
    several times faster.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int] | None, eos_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = ranks and tiktoken.Encoding(
            "words", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self._end = pa.array(
            [np.array(eos_id, TOKEN_ID_DTYPE).tobytes()], pa.large_binary()
        )

    def encode(self, texts: TextBuffer) -> tuple[pa.Buffer, np.ndarray]:
        """Return the concatenated token ids, with the EOS id after each text, and the token count of each text."""
        is_boundary = (
            _find_word_starts(texts.raw)
            if self._merger
            else np.zeros(len(texts.raw), bool)
        )
        is_boundary[texts.starts] = is_boundary[texts.ends] = is_boundary[
            texts.ends + 1
        ] = True
        offsets = np.flatnonzero(is_boundary)
        dict_encoded = _build_binary_array(
            offsets, pa.py_buffer(texts.raw)
        ).dictionary_encode()
        words = dict_encoded.dictionary.cast(pa.string())
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self._merger)
        id_lookup = pa.concat_arrays(
            [
                self._other_ids(words.filter(~is_plain)),
                self._plain_ids(words.filter(is_plain)),
                self._end,
            ]
        )
        lookup_indices = (
            np.where(
                is_plain, np.sum(~is_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        # Map the newline that follows each text in the buffer to the EOS id.
        codes = lookup_indices.take(dict_encoded.indices)
        eos_indices = np.searchsorted(offsets, texts.ends)
        codes[eos_indices] = len(words)
        _, id_offsets, ids = id_lookup.take(codes).buffers()
        return (
            ids,
            np.diff(np.frombuffer(id_offsets, np.int64)[eos_indices + 1], prepend=0)
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        """Join the words with newlines, encode them in one call, and split the ids on the newline token."""
        if not len(words):
            return pa.array([], pa.large_binary())
        joined_words = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[
                0
            ].as_py()
            + "\n"
        )
        ids = np.array(self._merger.encode_ordinary(joined_words), TOKEN_ID_DTYPE)
        newline_indices = np.flatnonzero(ids == ids[-1])
        offsets = np.append(0, newline_indices - np.arange(len(words)))
        return _build_binary_array(
            offsets * TOKEN_ID_DTYPE.itemsize,
            pa.py_buffer(np.delete(ids, newline_indices)),
        )

    def _other_ids(self, words: pa.Array) -> pa.Array:
        # Avoid the batch APIs: they start one thread per CPU core, each with its own cache.
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in words.to_pylist()
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )


def _find_word_starts(raw: bytes) -> np.ndarray:
    """Return a mask of the byte offsets that no match of the byte-level pre-tokenizer pattern can cross.

    Boundaries fall before a space adjacent to a visible character, on both sides of a newline between two visible
    characters, and before a comma or period that follows a letter. Only ASCII and accented Latin-1 letters are checked.
    """
    data = np.frombuffer(raw, np.uint8)
    lowercased = data | 32
    # In UTF-8, À to ÿ start with 0xC3. All of them are letters except × and ÷.
    is_accented = (data == 0xC3) & (np.roll(lowercased, -1) != 0xB7)
    is_letter = (
        (lowercased >= ord("a")) & (lowercased <= ord("z"))
        | is_accented
        | np.roll(is_accented, 1)
    )
    is_visible = (data > 32) & (data < 127) | is_letter
    inner = data[1:-1]
    is_boundary = np.zeros(len(data), bool)
    is_single_newline = (inner == ord("\n")) & is_visible[:-2] & is_visible[2:]
    is_boundary[2:] = is_single_newline
    is_boundary[1:-1] |= is_single_newline | (inner == ord(" ")) & (
        is_visible[:-2] | is_visible[2:]
    )
    is_boundary[1:-1] |= ((inner == ord(",")) | (inner == ord("."))) & is_letter[:-2]
    return is_boundary


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Buffer, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _build_binary_array(
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, ids
            ).cast(pa.binary()),
        }
    )
