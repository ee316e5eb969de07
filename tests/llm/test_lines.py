import os
import random
from collections import defaultdict
from itertools import pairwise

from tallyhouse.llm.lines import (
    MIN_FREQUENT_COPIES,
    MIN_RUN_CHARS,
    dedup_lines,
    drop_repeated_lines,
)
from tallyhouse.llm.queries import repeated_lines
from tallyhouse.llm.suffix_array import (
    compute_lcp_array,
    find_longest_previous_factors,
    build_suffix_array,
)
from tests.llm.support import collect_by_id, make_documents_df, read_sample_texts


def shared(first, second):
    return len(os.path.commonprefix([first, second]))


def reference_previous_matches(sequences):
    """Compute longest previous factors by comparing each suffix with all earlier ones that share its first symbol."""
    seen, match_lengths = defaultdict(list), {}
    for doc_id, symbols in sorted(sequences.items()):
        for pos, symbol in enumerate(symbols):
            if seen[symbol]:
                match_lengths[doc_id, pos] = max(
                    shared(symbols[pos:], other[start:])
                    for other, start in seen[symbol]
                )
            seen[symbol].append((symbols, pos))
    return match_lengths


def brute_force(texts, min_chars):
    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in texts.items() if text is not None
    }
    occurrences = defaultdict(list)
    for lines in lines_by_doc.values():
        for pos, line in enumerate(lines):
            occurrences[line].append((lines, pos))

    def should_remove(run):
        matches = (
            lines[start : start + len(run)] == run
            for lines, start in occurrences[run[0]]
        )
        return len("".join(run)) >= min_chars or (
            "".join(run).strip() and sum(matches) >= MIN_FREQUENT_COPIES
        )

    removed = {
        (doc_id, line_no)
        for (doc_id, pos), longest in reference_previous_matches(lines_by_doc).items()
        for length in [
            next(
                (
                    n
                    for n in range(longest, 0, -1)
                    if should_remove(lines_by_doc[doc_id][pos : pos + n])
                ),
                0,
            )
        ]
        for line_no in range(pos, pos + length)
    }
    return texts | {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed
        )
        for doc_id, lines in lines_by_doc.items()
    }


def test_suffix_array_lcp_and_longest_previous_factors_match_brute_force(
    spark, many_partitions
):
    rng = random.Random(2)
    sequences = {
        doc_id: rng.choices(range(3), (6, 2, 1), k=rng.randint(1, 16))
        for doc_id in range(-5, 60)
    }
    sequences |= {60: [0] * 16, 61: sequences[3], 62: [*sequences[4][:15], 2]}
    rows = [
        (doc_id, pos, symbol)
        for doc_id, symbols in sequences.items()
        for pos, symbol in enumerate(symbols)
    ]
    suffix_array_df = build_suffix_array(
        spark.createDataFrame(rows, "doc_id long, place int, symbol int"), ["symbol"]
    )
    lcp_df = compute_lcp_array(suffix_array_df)
    sorted_rows = sorted(lcp_df.collect())
    suffixes = [sequences[row.doc_id][row.place :] for row in sorted_rows]
    assert [row.serial for row in sorted_rows] == list(range(1, len(rows) + 1))
    assert suffixes == sorted(suffixes)
    assert [row.shared for row in sorted_rows] == [
        0,
        *(shared(*pair) for pair in pairwise(suffixes)),
    ]
    factors = find_longest_previous_factors(
        lcp_df, len(rows), block_suffixes=9
    ).collect()
    assert {
        (row.doc_id, row.place): row.length for row in factors
    } == reference_previous_matches(sequences)


def test_min_chars_applies_to_whole_run_of_lines(spark):
    texts = {
        1: "home\nnews\nshop\nfirst story",
        2: "other story\nhome\nnews\nshop",
        3: "home\nthird story\nnews\nshop",
        4: "said twice\nin between\nsaid twice",
        5: "nine char\n\n\nnine char",
        6: "other story\nhome\nnews\nshop",
        7: None,
        8: "",
        9: "",
        10: "ha ha\nha ha\nha ha",
        11: "\n".join([*map(str, range(200_000)), "first story", "x" * 2_000_000]),
    }
    actual = collect_by_id(
        dedup_lines(make_documents_df(spark, texts.items()), min_chars=10)
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == brute_force(
        texts, 10
    )
    assert [actual[doc_id].text for doc_id in (2, 4, 6, 7, 10)] == [
        "other story",
        "said twice\nin between",
        "",
        None,
        "ha ha",
    ]
    assert [row.n_removed for _, row in sorted(actual.items())] == [
        0,
        3,
        0,
        1,
        0,
        4,
        0,
        0,
        0,
        2,
        1,
    ]
    assert (actual[2].runs, actual[2].n_lines, actual[7].n_lines) == ([(1, 4)], 4, 0)


def test_removes_short_runs_if_frequent_and_not_blank(spark, many_partitions):
    texts = {
        n: f"Log in\n\nHelp\nstory {n}\n \nend {n}" for n in range(MIN_FREQUENT_COPIES)
    }
    texts |= {100 + n: f"question {n}\nYes." for n in range(MIN_FREQUENT_COPIES - 1)}
    rng = random.Random(3)
    line_pool = ["a", "b", "c", "", "x" * 30]
    texts |= {
        200 + n: "\n".join(rng.choices(line_pool, k=rng.randint(1, 8)))
        for n in range(60)
    }
    actual = collect_by_id(
        dedup_lines(make_documents_df(spark, texts.items()), block_suffixes=9)
    )
    assert (actual[1].text, actual[1].runs) == ("story 1\n \nend 1", [(0, 3)])
    assert actual[0].n_removed == actual[101].n_removed == 0
    assert {doc_id: row.text for doc_id, row in actual.items()} == brute_force(
        texts, MIN_RUN_CHARS
    )
    assert all(
        a.start < b.start and a.end < b.end
        for row in actual.values()
        for a, b in pairwise(row.runs)
    )


def test_filter_preserves_schema_and_drops_emptied_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a\nb"),
            (1, "a\nb"),
            (None, "c"),
            (2, "b\nc"),
            (3, "a\n "),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_repeated_lines(docs_df, min_chars=1)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.select("doc_id", "text", "runs").collect()) == [
        (1, "a\nb", "runs"),
        (2, "c", "runs"),
        (4, None, "runs"),
        (5, "", "runs"),
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_id(repeated_lines(spark, sample_dir)).items()
    }
    assert actual == brute_force(read_sample_texts(sample_dir), MIN_RUN_CHARS)
