"""Compare the strict JSON expressions with Python's JSON parser. All malformed inputs are synthetic test data."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.casts import to_amount

FIELD_NAMES = ("a", "sum")
SCALARS = [
    *(
        "0",
        "-7",
        "12345678901234567890123",
        "1.50",
        "12345678.50",
        "1.00499999999999999999",
        "1e2",
        "-2.5E-3",
        "1e400",
    ),
    *(
        "0.99999999999999999999",
        "999999999999.994999999",
        "100499999999999999999e-20",
        "true",
        "false",
        "null",
    ),
    *(
        '""',
        '" x"',
        '"true"',
        '"1e2"',
        '"{}"',
        '"[1]"',
        r'"{}"',
        r'"\"sum\": 1e2"',
        r'"a\\"',
        r'"é\n"',
    ),
    *('"Вера"', '": 1e5, "'),
]
KEYS = ['"a"', '"a"', '"A"', '"sum"', '"sum"', '""', r'"x\"sum"', '"items"', '"broken"']
CORRUPTION_TOKENS = [
    "",
    ",",
    '"',
    "'",
    "}",
    "]",
    "[",
    "{",
    " x",
    "0",
    ".",
    "-",
    "NaN",
    "\t",
    "/**/",
    ":",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "[1,]",
        '{"a": 1} {"a": 2}',
        "{1e2: 3}",
    ),
    *(
        '{"a": 1}], "items": [{"a": 2}',
        '{"a": 1}], "": [{"a": 2}',
        '[1]], "x": []}}',
        '[1]]}, "x": {"": [[2]',
    ),
    *('{"a": 1}, {"a": 2}', "[1], [2]", "[1]]}", ' \n{"a" : 1}\t', " [ ] "),
]
JSON_TYPE_NAMES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
INVALID = object()


def random_json(rng, depth):
    type_selector = rng.random() if depth else 1
    if type_selector < 0.4:
        members = (
            f"{rng.choice(KEYS)}{rng.choice([':', ': '])}{random_json(rng, depth - 1)}"
            for _ in range(4)
        )
        return "{" + ", ".join(list(members)[: rng.randrange(5)]) + "}"
    if type_selector < 0.7:
        return (
            "["
            + ",".join(random_json(rng, depth - 1) for _ in range(rng.randrange(4)))
            + "]"
        )
    return rng.choice(SCALARS)


def corrupt_json(rng, text):
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(CORRUPTION_TOKENS)
        + text[position + rng.randrange(2) :]
    )


def parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def typed(value):
    """Recursively tag scalars with their type to distinguish ``true`` from 1, which compare equal in Python."""
    if isinstance(value, dict):
        return {name: typed(member) for name, member in value.items()}
    return list(map(typed, value)) if isinstance(value, list) else (type(value), value)


@pytest.fixture(scope="module")
def results(spark):
    """Return a function that evaluates an expression on fuzzed inputs as (text, Python value, Spark result) tuples."""
    rng = random.Random(11)
    valid_texts = [random_json(rng, rng.choice([1, 1, 2, 3])) for _ in range(4000)]
    texts_df = spark.createDataFrame(
        [
            (t,)
            for t in (
                *EDGE_CASE_TEXTS,
                *valid_texts,
                *(corrupt_json(rng, t) for t in valid_texts),
            )
        ],
        "t string",
    )
    return lambda expr_fn: [
        (t, parsed(t), actual)
        for t, actual in texts_df.select("t", expr_fn(F.col("t"))).collect()
    ]


def test_parse_json_fields_returns_last_top_level_value_at_full_precision(results):
    for text, value, actual in results(
        lambda column: strict_json.parse_json_fields(column, FIELD_NAMES)
    ):
        assert (actual is not None) == isinstance(value, dict), text
        for name in FIELD_NAMES if actual is not None else ():
            expected = value.get(name)
            if expected is None or isinstance(expected, str):
                assert actual[name] == expected, text
            elif isinstance(expected, dict | list):
                assert len(parsed(actual[name])) == len(expected), text
            else:
                assert typed(parsed(actual[name])) == typed(expected), text


def test_amount_fast_path_rounds_to_same_cents_as_exact_parsing(results):
    def parse_exact_and_fast(column):
        return F.array(
            *(
                to_amount(
                    strict_json.parse_json_fields(column, ["sum"], amounts)["sum"]
                )
                for amounts in ([], ["sum"])
            )
        )

    for text, _, (exact_amount, fast_amount) in results(parse_exact_and_fast):
        assert fast_amount == exact_amount, text


def test_elements_preserves_json_values(results):
    for text, value, actual in results(strict_json.elements):
        assert (actual is not None) == isinstance(value, list), text
        assert actual is None or typed(list(map(parsed, actual))) == typed(value), text


def test_array_length_is_null_for_non_arrays(results):
    for text, value, actual in results(strict_json.array_length):
        assert actual == (len(value) if isinstance(value, list) else None), text


def test_get_field_types_lists_each_field_once(results):
    for text, value, actual in results(
        lambda column: strict_json.get_field_types(strict_json.shape(column))
    ):
        assert (actual is not None) == isinstance(value, dict), text
        assert actual is None or sorted(map(tuple, actual)) == sorted(
            (k, JSON_TYPE_NAMES[type(v)]) for k, v in value.items()
        ), text


def test_is_string_field_distinguishes_strings_from_other_json_types(results):
    for text, value, actual in results(
        lambda column: strict_json.is_string_field(column, "a")
    ):
        assert not isinstance(value, dict) or bool(actual) == isinstance(
            value.get("a"), str
        ), text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"a":{"sum":7},"sum":4.449}', ('{"sum":7}', "4.449")),
        ('{"\\u0073um": 1.00499999999999999999}', (None, "1.00499999999999999999")),
        ('{"a": 1}],"﷐":[]}} junk', None),
        ('{"a": 1}],"\\uFDD0":[]}} junk', None),
        ('{"a": 1}]},"﷐":{"":[{"a": 2}', None),
        ('{"a": "﷐"}', ("﷐", None)),
    ],
)
def test_parse_json_fields_handles_nested_keys_escaped_keys_and_envelope_injection(
    spark, text, expected
):
    assert (
        spark.range(1)
        .select(
            strict_json.parse_json_fields(F.lit(text), FIELD_NAMES, amounts=["sum"])
        )
        .first()[0]
        == expected
    )


def test_rejects_input_that_spoofs_sentinel_or_escapes_envelope(spark):
    injection_templates = [
        "V,V",
        "V,V]} junk",
        'V,V],"other":[V',
        'V],"items":[V,V',
        'V],"items":[V,V,V]}',
        'V],"items":[',
        "",
    ]
    rows = [
        (template.replace("V", value),)
        for template in injection_templates
        for value in ('{"a":"1","seal":"1"}', '["1"]')
    ]
    text = F.col("text")
    parse_exprs = (
        strict_json.parse_json_fields(text, FIELD_NAMES),
        strict_json.shape(text),
        strict_json.elements(text),
    )
    assert spark.createDataFrame(rows, "text string").select(
        *parse_exprs
    ).collect() == [(None, None, None)] * len(rows)
