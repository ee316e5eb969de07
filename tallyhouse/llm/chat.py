"""Chat formatting with a loss mask, using only native Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into a block, and
the blocks are concatenated::

    <s>[SYS]be brief[/SYS][INST]hello[SEP]anyone there?[/INST][ANSWER]yes</s>[ROLE]tool[SAYS]42[/ROLE]

A control string inside a text is escaped with a backslash after its first character; if it already has backslashes
there, one more is added. This prevents marker injection and lets every text round-trip exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chat template: opening and closing markers per role. Other roles use generic markers, with the name after the opening.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_OPEN = "[ROLE]"
OTHER_SAYS = "[SAYS]"
OTHER_CLOSE = "[/ROLE]"
BEGIN, SEPARATOR = "<s>", "[SEP]"
TRAINED_ROLE = "assistant"

OPENING_MARKERS = [*(opening for opening, _ in ROLE_MARKERS.values()), OTHER_OPEN]
CLOSING_MARKERS = [*(closing for _, closing in ROLE_MARKERS.values()), OTHER_CLOSE]
CONTROL_STRINGS = [BEGIN, SEPARATOR, OTHER_SAYS, *OPENING_MARKERS, *CLOSING_MARKERS]
PAGE_CHARS = 4096
PAGE_TURNS = 512


def format_conversations(
    turns_df: DataFrame, split_every: int | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training example per conversation.

    Returns ``conv_id``, the ``formatted`` text, ``n_blocks`` and ``loss_spans``: the zero-based ``start`` and
    ``length``, in code points, of each assistant text within the formatted text.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, and ties are broken by role and text. Duplicate rows are kept. A single shuffle groups the turns, so
    each conversation must fit in memory, as must its output row. For very long conversations, ``split_every`` starts
    a new example every that many turn numbers and adds the example's index as ``part``.
    """
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part_cols = (
        [F.floor(F.col("turn") / split_every).alias("part")] if split_every else []
    )
    blocks_df = turns_df.groupBy("conv_id", *part_cols).agg(
        _merge_consecutive_turns(F.sort_array(F.collect_list(turn))).alias("blocks")
    )
    key_cols = blocks_df.columns[:-1]
    segments_df = blocks_df.select(
        *key_cols,
        F.size("blocks").alias("n_blocks"),
        F.flatten(F.transform("blocks", _build_segments)).alias("segments"),
    )
    rendered = F.transform(
        "segments",
        lambda segment: F.concat(segment.before, segment.text, segment.after),
    )
    return segments_df.select(
        *key_cols,
        F.concat(F.lit(BEGIN), F.array_join(rendered, "")).alias("formatted"),
        "n_blocks",
        _compute_loss_spans(F.col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into an array of ``role`` and ``text`` structs, splitting merged turns."""
    block_pattern = f"(?s)((?:{_build_alternation(OPENING_MARKERS)}).*?)(?:{_build_alternation(CLOSING_MARKERS)})"
    header_pattern = f"(?s)^(?:{re.escape(OTHER_OPEN)}(.*?){re.escape(OTHER_SAYS)}|{_build_alternation(OPENING_MARKERS)})"

    def parse_block(block_text: Column) -> Column:
        known_roles = (
            F.when(block_text.startswith(opening), role)
            for role, (opening, _) in ROLE_MARKERS.items()
        )
        role = F.coalesce(
            *known_roles,
            unescape_control_strings(F.regexp_extract(block_text, header_pattern, 1)),
        )
        texts = F.split(
            F.regexp_replace(block_text, header_pattern, ""), re.escape(SEPARATOR)
        )
        return _evaluate_once(
            role,
            lambda name: F.transform(
                texts, lambda text: _make_turn(name, unescape_control_strings(text))
            ),
        )

    return F.flatten(
        F.transform(
            F.regexp_extract_all(formatted, F.lit(block_pattern), 1), parse_block
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    # Indexing by code point scans the string, so extract spans from short pages rather than the full text.
    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span.start / PAGE_CHARS) + 1
        n_pages = F.floor(span.length / PAGE_CHARS) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int"), n_pages.cast("int")), ""
        )
        return unescape_control_strings(
            page_text.substr(span.start % PAGE_CHARS + 1, span.length)
        )

    paged_text = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0)
    return _evaluate_once(
        paged_text,
        lambda pages: F.array_join(
            F.transform(loss_spans, lambda span: extract_span(pages, span)), ""
        ),
    )


def escape_control_strings(text: Column) -> Column:
    """Escape each control string in a text by inserting a backslash after its first character."""
    return F.regexp_replace(text, _build_control_start_pattern(""), r"$1\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse :func:`escape_control_strings`."""
    return F.regexp_replace(text, _build_control_start_pattern(r"\\"), "$1")


def _build_control_start_pattern(escape_pattern: str) -> str:
    first_chars = sorted({control[0] for control in CONTROL_STRINGS})
    return rf"([{re.escape(''.join(first_chars))}]){escape_pattern}(?=\\*+(?:{_build_alternation(control[1:] for control in CONTROL_STRINGS)}))"


def _build_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _reduce_in_pages(
    values: Column, identity: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce a non-empty array in order with the associative function ``combine`` and its ``identity`` element.

    Every step copies the accumulator, so each page is reduced separately and the partial results are then combined.
    """

    def reduce_pages(elements: Column) -> Column:
        page_starts = F.sequence(F.lit(1), F.size(elements), F.lit(PAGE_TURNS))
        return F.transform(
            page_starts,
            lambda start: F.aggregate(
                F.slice(elements, start, PAGE_TURNS), identity, combine
            ),
        )

    return F.aggregate(_evaluate_once(values, reduce_pages), identity, combine)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a ``role`` and its consecutive ``texts``."""

    def make_block_array(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    def merge_blocks(left: Column, right: Column) -> Column:
        last = F.try_element_at(left, F.lit(-1))
        first = right[0]
        boundary_block = make_block_array(first.role, F.concat(last.texts, first.texts))
        merged = F.concat(
            F.slice(left, 1, F.size(left) - 1),
            boundary_block,
            F.slice(right, 2, F.size(right)),
        )
        return F.when(last.role == first.role, merged).otherwise(F.concat(left, right))

    single_turn_blocks = F.transform(
        turns, lambda turn: make_block_array(turn.role, F.array(turn.text))
    )
    return _reduce_in_pages(
        single_turn_blocks,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_blocks,
    )


def _build_segments(block: Column) -> Column:
    """Build one segment per text in a block: the escaped text and the markers ``before`` and ``after`` it."""

    def get_marker(marker_index: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(block.role == role, markers[marker_index])
                for role, markers in ROLE_MARKERS.items()
            ),
            default,
        )

    opening = get_marker(
        0,
        F.concat(
            F.lit(OTHER_OPEN), escape_control_strings(block.role), F.lit(OTHER_SAYS)
        ),
    )
    closing = get_marker(1, F.lit(OTHER_CLOSE))
    return F.transform(
        block.texts,
        lambda text, index: F.struct(
            F.when(index == 0, opening).otherwise(SEPARATOR).alias("before"),
            escape_control_strings(text).alias("text"),
            F.when(index == F.size(block.texts) - 1, closing)
            .otherwise("")
            .alias("after"),
            (block.role == TRAINED_ROLE).alias("trained"),
        ),
    )


def _compute_loss_spans(segments: Column) -> Column:
    """Compute the loss spans by reducing the segments to a summary of their total ``length`` and trained ``spans``."""
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")

    def make_summary(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def make_span(start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), length.alias("length"))

    def shift_spans(spans: Column, offset: Column | int) -> Column:
        return F.transform(
            spans, lambda span: make_span(span.start + offset, span.length)
        )

    def summarize_segment(segment: Column) -> Column:
        start = F.length(segment.before)
        length = F.length(segment.text)
        spans = F.when(segment.trained, F.array(make_span(start, length))).otherwise(
            empty_spans
        )
        return make_summary(start + length + F.length(segment.after), spans)

    def merge_summaries(left: Column, right: Column) -> Column:
        return make_summary(
            left.length + right.length,
            F.concat(left.spans, shift_spans(right.spans, left.length)),
        )

    return shift_spans(
        _reduce_in_pages(
            F.transform(segments, summarize_segment),
            make_summary(F.lit(0), empty_spans),
            merge_summaries,
        ).spans,
        len(BEGIN),
    )
