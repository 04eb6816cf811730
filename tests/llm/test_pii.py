"""Tests for PII seed detection against reference regexes, and for bootstrapping. All PII here is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from orderbook.llm.mentions import find_mentions
from orderbook.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from tests.compare import get_physical_plan, rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    create_documents,
)

SEEDS_ONLY = BootstrapConfig(max_steps=0)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def plainly_masked(text):
    segments, masked_end = [], 0
    for kind, start, end in sorted(
        plain_spans(text), key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= masked_end:
            segments.append(f"{text[masked_end:start]}[{kind.upper()}]")
        masked_end = max(masked_end, end)
    return "".join(segments) + text[masked_end:]


def collect_spans(df):
    return [
        [tuple(span[:3]) for span in spans]
        for _, spans in rows(df, "doc_id", "pii_spans")
    ]


@pytest.fixture(scope="module")
def tangled():
    rng = random.Random(0)
    parts = [
        "a@b.example",
        "@",
        ".",
        ".",
        " ",
        " ",
        "-",
        "+",
        "_",
        "x",
        "é",
        "\U0001f600",
        "\n",
        "1",
        "25",
        "256",
        "007",
    ]
    parts += [
        "192.0.2.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
        "+4222222222222",
    ]
    return [
        "".join(rng.choices(parts, k=size))
        for size in [*(rng.randint(0, 25) for _ in range(500)), 9000]
    ]


def test_seed_spans_match_reference_patterns(spark, tangled):
    assert collect_spans(
        find_personal_data(documents(spark, tangled), SEEDS_ONLY)
    ) == list(map(plain_spans, tangled))


def test_masking_covers_overlapping_spans_and_preserves_other_text(spark, tangled):
    masked = rows(
        mask_personal_data(documents(spark, tangled), SEEDS_ONLY), "doc_id", "text"
    )
    assert masked == list(enumerate(map(plainly_masked, tangled)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("max_steps", "reaches_member_id"), [(1, False), (3, True)])
def test_bootstrap_iteratively_finds_new_identifiers_from_seed_contexts(
    spark, max_steps, reaches_member_id
):
    national_numbers = [f"020 7946 00{n:02}" for n in range(12)]
    texts = [f"Please call me at +1 555 555 01{n:02} today" for n in range(60)]
    texts += [f"Call me at: {number}." for number in national_numbers]
    texts += [f"ping {number} soon" for number in national_numbers]
    texts += [f"catalogue item 55{n:04}" for n in range(30)] + [
        "catalogue item 192.0.2.7"
    ] * 50
    test_texts = [
        "ping MX-204817 soon",
        f"é {national_numbers[0]}",
        "catalogue item 559999",
        "call me at noon, room 12",
    ]

    actual = collect_spans(
        find_personal_data(
            documents(spark, test_texts + texts), BootstrapConfig(max_steps=max_steps)
        )
    )
    assert actual[:4] == [
        [("identifier", 5, 14)] * reaches_member_id,
        [("identifier", 2, 15)],
        [],
        [],
    ]
    assert actual[4] == [("phone", 18, 33)]


def test_supports_custom_seeds(spark):
    seeds = tuple(f"P-8800{n}" for n in range(6))
    docs_df = documents(spark, [f"patient {value}" for value in ("P-12345", *seeds)])
    assert (
        rows(mask_personal_data(docs_df, BootstrapConfig(seeds=seeds)), "text")
        == [("patient [IDENTIFIER]",)] * 7
    )


def reference_confidences(texts, config):
    """Compute expected bootstrap confidences for texts of space-separated words, IP addresses and numbers."""
    n_occurrences = Counter()
    n_mentions = Counter()
    values_by_pattern = defaultdict(set)
    for text in set(texts):
        words = re.findall("[a-z]+", text)
        n_occurrences.update([*words, *map(" ".join, zip(words, words[1:]))])
        for left_context, value in re.findall("([a-z ]*) ([0-9.]+)", text):
            for pattern in {" ".join(left_context.split()[-n:]) for n in (1, 2)}:
                n_mentions[pattern] += 1
                values_by_pattern[pattern].add(value)
    candidate_sets = [
        values
        for pattern, values in values_by_pattern.items()
        if n_mentions[pattern] >= 0.2 * n_occurrences[pattern]
    ]
    seeds, confidences = {
        value: 1
        for values in values_by_pattern.values()
        for value in values
        if "." in value
    }, {}
    for _ in range(config.max_steps):
        error_rates = defaultdict(list)
        for values in candidate_sets:
            precision = sum((confidences | seeds).get(value, 0) for value in values) / (
                len(values) + 2
            )
            for value in values if precision >= 0.6 else ():
                error_rates[value].append(1 - precision)
        confidences = {
            value: 0.9 * (1 - math.prod(rates)) for value, rates in error_rates.items()
        }
    return confidences | seeds


def test_confidences_match_reference_bootstrap(spark):
    rng = random.Random(1)
    config = BootstrapConfig(max_steps=4)
    texts = []
    numbers = [str(n) for n in range(70000, 70060)]
    # For each context word: its seed fraction, its non-seed values, and how often it also occurs without a value.
    contexts = {
        "host": (0.8, numbers[:15], 0),
        "peer": (0.3, numbers[5:20], 1),
        "item": (0.1, numbers[15:], 0),
    }
    for word, (seed_fraction, non_seeds, n_without_value) in [
        *contexts.items(),
        ("the", (0.9, numbers[-5:], 9)),
    ] * 50:
        value = (
            f"192.0.2.{rng.randrange(200)}"
            if rng.random() < seed_fraction
            else rng.choice(non_seeds)
        )
        texts.append(
            f"{rng.choice(['my', 'our'])} {word} {value} so"
            + f" my {word} our {word}" * n_without_value
        )
    texts += ["host host host"] * 300
    actual = rows(
        find_personal_data(documents(spark, texts), config), "text", "pii_spans"
    )
    confidences = {
        text[span.start : span.end]: span.confidence
        for text, spans in actual
        for span in spans
    }
    assert confidences == pytest.approx(reference_confidences(texts, config), abs=1e-5)
    assert 10 < len(confidences.keys() & set(numbers)) <= 20


def test_few_seeds_mask_all_secrets_and_preserve_non_pii_numbers(spark, data_dir):
    non_pii_text = (
        "A city of 125000 people. See the 2024-03-15 minutes and the ISO-27001 rules"
    )
    corpus_df = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select(
        "doc_id", "text"
    )
    texts = [
        text for (text,) in rows(corpus_df.where("text like '%token = %'"), "text")
    ]
    secrets = sorted(
        {secret for text in texts for secret in re.findall(r'token = "(\w+)"', text)}
    )
    docs_df = corpus_df.union(spark.createDataFrame([(-1, non_pii_text)]))
    masked_df = mask_personal_data(
        docs_df, BootstrapConfig(seeds=tuple(secrets[:4]), labels=())
    )
    (_, non_pii_output), *secret_rows = rows(
        masked_df.where(
            "doc_id = -1 or text ilike '%token = %' or text like '%[IDENTIFIER]%'"
        )
    )
    assert non_pii_output == non_pii_text and len(secrets) > 100
    for _, text in secret_rows:
        assert (
            text.lower().count('token = "')
            == text.count('"[IDENTIFIER]"')
            == text.count("[IDENTIFIER]")
        )


def test_labelled_value_is_masked_in_all_documents(spark):
    texts = [
        'PASSWORD="hunter12345"',
        "SSN: 000-12-3456",
        "try hunter12345",
        "a token 12345 times over",
    ]
    expected = [
        'PASSWORD="[IDENTIFIER]"',
        "SSN: [IDENTIFIER]",
        "try [IDENTIFIER]",
        texts[-1],
    ]
    assert rows(
        mask_personal_data(documents(spark, texts), SEEDS_ONLY), "doc_id", "text"
    ) == list(enumerate(expected))


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_texts = [
        f"{prefix} a@b.example"
        for prefix in (
            "x" * 10**6,
            "1" * 10**6,
            "1 " * 10**5 + "x",
            "+" + "1." * 3 + "(" * 10**5,
        )
    ]
    pii_rows = [
        (None, "a@b.example"),
        (9, "a@b.example"),
        (9, "a@b.example"),
        (10, "a@b.example " * 30_000),
    ]
    pii_rows += enumerate(long_texts, 11)
    docs_df = with_clashing_columns(
        create_documents(spark, make_edge_case_rows() + pii_rows)
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = make_edge_case_rows() + [
        (doc_id, text.replace("a@b.example", "[EMAIL]")) for doc_id, text in pii_rows
    ]
    assert rows(masked_df, "doc_id", "text") == rows(
        create_documents(spark, expected), "doc_id", "text"
    )
    assert (
        rows(find_personal_data(docs_df.where("doc_id < 3")), "spans", "pii_spans")
        == [("theirs", [])] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_find_mentions_uses_no_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        find_mentions(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow", plan)
