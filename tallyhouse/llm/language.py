"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from sample text. A text is compressed with every dictionary
and assigned the language with the smallest output. The prediction is rejected if the runner-up is nearly as small.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_bytes

UNDETERMINED = "und"
MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 5
# Split texts into short frames; otherwise a long text would compress against itself instead of the dictionary.
FRAME_BYTES = 2048
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
NON_LANGUAGE_BYTES = (string.digits + string.punctuation).encode()


def train_dictionaries(
    docs: DataFrame,
    sample_docs: int = 512,
    sample_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from up to ``sample_docs`` excerpts of ``sample_chars`` characters.

    Rows without a language or text are ignored, and excerpts are deduplicated. The three limits bound the data
    collected to the driver. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    # Sample the middle of each text, which has less boilerplate than the start or end.
    excerpt = F.expr(
        f"substring(text, greatest(length(text) - {sample_chars}, 0) div 2 + 1, {sample_chars}) AS text"
    )
    labelled = docs.filter("lang IS NOT NULL").select("lang", excerpt)
    # Duplicate excerpts are sampled together and used once, so the sampling rate must be based on distinct counts.
    lang_counts = dict(
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    if not lang_counts:
        return {}
    sample_modulus = F.create_map(
        *(
            F.lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, max(1, count // (4 * sample_docs)))
        )
    )
    candidates = labelled.filter(
        F.xxhash64("text") % sample_modulus[F.col("lang")] == 0
    ).filter("text <> ''")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    sample = (
        candidates.distinct()
        .select("lang", rank.alias("place"), "text")
        .filter(F.col("place") <= sample_docs)
    )
    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, _, text in sorted(sample.collect()):
        excerpts_by_lang.setdefault(lang, []).append(text)
    return {
        lang: b" ".join(_normalize_texts(pa.array(texts)))
        for lang, texts in excerpts_by_lang.items()
    }


def predict_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> Column:
    """Predict the language of each full text as a struct of ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the margin: the relative reduction in compressed size from the runner-up to the best language. The
    no-dictionary baseline can also be the runner-up. A text scoring below ``min_margin`` is rejected but still gets
    a prediction; ties are broken by language name. Texts that are null or have no letters are rejected as ``und``
    with score 0, as are all texts if ``dictionaries`` is empty.
    """
    languages = sorted(dictionaries)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _create_compressor(content)
            for content in [*(dictionaries[lang] for lang in languages), b""]
        ]
        for batch in batches:
            yield pa.concat_arrays(
                [
                    _classify_texts(batch[chunk], languages, compressors, min_margin)
                    for chunk in slice_by_bytes(batch)
                ]
            )

    return classify(text)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row, even if its id is null or duplicated."""
    prediction = predict_language(F.col("text"), dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose ``text`` is rejected by :func:`predict_language`, preserving all columns."""
    return docs.filter(
        ~predict_language(F.col("text"), dictionaries, min_margin).rejected
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        text.translate(WHITESPACE_TO_SPACE, NON_LANGUAGE_BYTES) for text in lowercased
    ]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a dictionary compressor with minimal frame header overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify_texts(
    texts: pa.Array,
    languages: list[str],
    compressors: list[zstandard.ZstdCompressor],
    min_margin: float,
) -> pa.StructArray:
    text_frames = [
        [text[i : i + FRAME_BYTES] for i in range(0, len(text), FRAME_BYTES)]
        for text in _normalize_texts(texts)
    ]
    sizes = np.array(
        [
            [
                sum(len(compressor.compress(frame)) for frame in frames)
                for frames in text_frames
            ]
            for compressor in compressors
        ]
    )
    best_idx = np.full(len(texts), len(languages))
    margins = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if languages:
        best_idx[valid_rows] = sizes[:-1, valid_rows].argmin(axis=0)
        margins[valid_rows] = (
            1
            - sizes[best_idx[valid_rows], valid_rows]
            / np.sort(sizes[:, valid_rows], axis=0)[1]
        )
    columns = [
        pa.array([*languages, UNDETERMINED]).take(best_idx),
        margins,
        (margins < min_margin) | (best_idx == len(languages)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])
