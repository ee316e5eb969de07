"""Synthetic labelled examples for training the secret tagger on an unlabelled corpus.

Corpus excerpts provide the background text. Some are injected with a random credential in a publicly documented
format, and others with a hard negative. Any other secrets in the text are labelled by the rule-based detector.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.frames import bounded_sample
from tallyhouse.llm.secret_rules import Span, rule_spans

Example = tuple[str, list[Span]]

# In templates, "<hex 8>" expands to eight random characters from that alphabet, and "<word 3-9>" to three to nine.
ALPHABETS = {
    "word": string.ascii_lowercase,
    "caps": string.ascii_uppercase,
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "code": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
    "base": string.ascii_letters + string.digits + "+/",
}
# Common credential formats. The secret value is delimited by « and ».
CREDENTIAL_TEMPLATES = (
    "«ghp_<mixed 36>»",
    "«glpat-<mixed 20>»",
    "«xoxb-<digit 12>-<digit 13>-<mixed 24>»",
    "«sk_live_<mixed 24-40>»",
    "«sk-<mixed 32-48>»",
    "«AIza<url 35>»",
    "«AKIA<code 16>»",
    "«ASIA<code 16>»",
    "«eyJ<mixed 17-33>.eyJ<mixed 24-70>.<url 43>»",
    "Authorization: Bearer «<mixed 24-48>»",
    "Authorization: Basic «<mixed 22-38>»==",
    "aws_secret_access_key = «<mixed 2><base 36><mixed 2>»",
    "AccountKey=«<mixed 2><base 82><mixed 2>»==;",
    '"client_secret": "«<mixed 24-40>»"',
    "export <caps 3-8>_KEY=«<mixed 20-40>»",
    "private_key: '«<mixed 24-44>»'",
    'token = "«<hex 32-40>»"',
    "password: «<mixed 6-14><digit 1>»",
    "the password is «<caps 1><mixed 7-13><digit 1>»",
    "pwd=«<caps 1><mixed 7-13><digit 1>»;",
    "postgres://<word 4-8>:«<caps 1><mixed 8-16><digit 1>»@<word 4-9>.example.com/<word 3-7>",
    "-----BEGIN PRIVATE KEY-----\n«MII<base 61>\n<base 64>\n<base 20><mixed 2>»\n-----END PRIVATE KEY-----",
)
# Strings that resemble or mention credentials but contain no secret.
HARD_NEGATIVE_TEMPLATES = (
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "commit <hex 7-12>",
    "v<digit 1>.<digit 2>.<digit 1>-rc<digit 1>",
    "https://<word 4-9>.example.org/<word 3-8>/<digit 4-7>?page=<digit 1>",
    "<word 3-12>.<digit 2>@<word 4><digit 1>.example.com",
    "<digit 3>.<digit 2>.<digit 1-3>.<digit 3>",
    "+<digit 1>-<digit 3>-<digit 3>-<digit 4>",
    "<digit 12-19>",
    "<digit 4>-<digit 2>-<digit 2>T<digit 2>:<digit 2>:<digit 2>Z",
    "<word 3-6><caps 1><word 4-8><caps 1><word 4-9><caps 1><word 3-7>(<word 1-5>)",
    "<word 3-7>_<word 3-7> = <digit 1-5>",
    '"<word 4-8>": "<word 4-12>"',
    "export <caps 3-8>_HOME=/<word 3>/<word 4-8>",
    "<caps 3-24>!! <caps 3-12>",
    "<caps 1><word 18-34>",
    "the password is <word 4-9>",
    "a secret <word 3-8> and the key to a token of <word 4-9>",
)


def generate_labelled_examples(
    docs: DataFrame, sample_docs: int = 2000, excerpt_chars: int = 80
) -> list[Example]:
    """Generate ``sample_docs`` examples from sampled ``text`` excerpts, reusing excerpts if the table is too small."""
    start_expr = (
        f"pmod(xxhash64(text), greatest(length(text) - {excerpt_chars}, 0) + 1) + 1"
    )
    sample = bounded_sample(
        docs.select("text"),
        sample_docs,
        f"substring(text, int({start_expr}), {excerpt_chars}) AS text",
    )
    excerpts = [row.text or "" for row in sample.collect()] or [""]
    rng = random.Random(0)
    examples = [
        _inject_synthetic_value(excerpts[i % len(excerpts)], rng)
        for i in range(sample_docs)
    ]
    rule_matches = rule_spans(
        pa.array([text for text, _ in examples]), values_only=True
    )
    return [
        (text, [*detected, *injected])
        for (text, injected), detected in zip(examples, rule_matches, strict=True)
    ]


def fill_template(template: str, rng: random.Random) -> str:
    """Replace a template's placeholders with random characters."""

    def expand_placeholder(match: re.Match[str]) -> str:
        alphabet, min_len, max_len = match.groups()
        return "".join(
            rng.choices(
                ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    return re.sub(r"<(\w+) (\d+)(?:-(\d+))?>", expand_placeholder, template)


def _inject_synthetic_value(excerpt: str, rng: random.Random) -> Example:
    parts = re.split(
        "[«»]",
        fill_template(
            rng.choice(
                rng.choice([CREDENTIAL_TEMPLATES, HARD_NEGATIVE_TEMPLATES, [""]])
            ),
            rng,
        ),
    )
    offset = rng.choice([0, *(match.end() for match in re.finditer(r"\s", excerpt))])
    text = (
        excerpt[:offset]
        + "".join(parts)
        + rng.choice(["", *(sep + excerpt[offset:] for sep in (" ", "\n", ". "))])
    )
    start = offset + len(parts[0])
    return text, [Span("planted", start, start + len(secret)) for secret in parts[1:2]]
