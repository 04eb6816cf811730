"""Tests for transcript parsing: Viterbi versus brute-force search, and round trips. All conversations are synthetic."""

import random
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from orderbook.llm.queries import canonical_turns
from orderbook.llm.speaker_model import PARTS, PAUSES, line_features
from orderbook.llm.transcripts import train_speaker_model, parse_transcripts
from tests.compare import rows
from tests.llm.samples import generate_text, with_clashing_columns

EXAMPLES_SCHEMA = (
    "turns array<struct<role string, text string>>, starts_transcript boolean"
)
ROLE_PREFIX_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### Setup\n", "user": "### Human\n", "assistant": "### Bot\n"},
    {"system": "[note] ", "user": "[10:42] Kim: ", "assistant": "[10:43] Lou: "},
    {"system": "[note] ", "user": "Lou: ", "assistant": "Kim: "},
]


def generate_turns(rng, n_turns):
    def generate_utterance(role):
        if role == "user":
            return f"{generate_text(rng, rng.randint(2, 6))}?"
        extra_lines = [
            rng.choice(["", "Note: ", "\n"]) + f"{generate_text(rng, 25)}."
            for _ in range(rng.randint(0, 3))
        ]
        return "\n".join([f"{generate_text(rng, 20)}.", *extra_lines])

    roles = ["system"] * (rng.random() < 0.3) + [
        ("user", "assistant")[n % 2] for n in range(n_turns)
    ]
    return [(role, generate_utterance(role)) for role in roles]


def format_turns(turns, style):
    return [(role, style[role] + text) for role, text in turns]


def format_transcript(turns, style):
    return "\n".join(text for _, text in format_turns(turns, style))


def create_pages_df(spark, page_rows):
    return spark.createDataFrame(page_rows, "conv_id long, page long, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (format_turns(generate_turns(rng, 6), style), True)
        for style in ROLE_PREFIX_STYLES * 40
    ]
    examples += [
        (None, None),
        ([None, (None, "x"), ("user", None), ("critic", "x")], True),
    ]
    return train_speaker_model(
        with_clashing_columns(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    )


def test_viterbi_matches_brute_force(model):
    lines = ["Kim: well?", "", "Note: a longer line follows.", "Lou: so"]
    emission_scores = [
        sum(
            table[value]
            for table, value in zip(model.emissions, line_features(line), strict=True)
        )
        for line in lines
    ]

    def score_path(path):
        if [state % len(PARTS) == PAUSES for state in path] != [
            line == "" for line in lines
        ]:
            return -np.inf
        transition_score = sum(
            model.transitions[transition]
            for transition in pairwise((model.start, *path))
        )
        return transition_score + sum(
            emission[state]
            for emission, state in zip(emission_scores, path, strict=True)
        )

    (scores,), (paths,) = model.viterbi(lines, [model.start])
    states = range(len(model.transitions))
    best_scores = [
        max(score_path((*path, end_state)) for path in product(states, repeat=3))
        for end_state in states
    ]
    np.testing.assert_allclose(scores, best_scores)
    np.testing.assert_allclose(list(map(score_path, paths.tolist())), best_scores)


def test_round_trips_new_conversations_including_unseen_speaker_names(spark, model):
    rng = random.Random(1)
    styles = [
        *ROLE_PREFIX_STYLES,
        {"system": "System: ", "user": "Robin: ", "assistant": "Helpdesk: "},
    ] * 8
    chats = [generate_turns(rng, rng.randint(1, 8)) for _ in styles]
    pages_df = create_pages_df(
        spark,
        [
            (n, 0, format_transcript(turns, style))
            for n, (turns, style) in enumerate(zip(chats, styles, strict=True))
        ],
    )
    expected = [
        (n, turn_index, *turn)
        for n, turns in enumerate(chats)
        for turn_index, turn in enumerate(turns)
    ]
    assert (
        rows(parse_transcripts(pages_df, model), "conv_id", "turn", "role", "text")
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_long_transcript_parsing_is_independent_of_page_size(spark, model):
    turns = generate_turns(random.Random(2), 600)
    lines = format_transcript(turns, ROLE_PREFIX_STYLES[3]).split("\n")
    pages = [
        (size, i, "\n".join(lines[i : i + size]))
        for size in (1, 7, 10**6)
        for i in range(0, len(lines), size)
    ]
    expected = [
        (size, turn_index, *turn)
        for size in (1, 7, 10**6)
        for turn_index, turn in enumerate(turns)
    ]
    assert (
        rows(
            parse_transcripts(create_pages_df(spark, pages), model),
            "conv_id",
            "turn",
            "role",
            "text",
        )
        == expected
    )


def test_learns_roles_from_examples_without_leaking_held_out_annotations(spark):
    rng = random.Random(5)
    style = ROLE_PREFIX_STYLES[0] | {"tool": "Tool: "}
    annotated = []
    expected = []
    for conv_id in range(60):
        turns, held_out = [
            *generate_turns(rng, 2),
            ("tool", generate_text(rng, 3)),
            *generate_turns(rng, 2)[-1:],
        ], crc32(b"%d" % conv_id) % 5 == 0
        annotations = (
            [("liar", text) for _, text in format_turns(turns, style)] * 9
            if held_out
            else format_turns(turns, style)
        )
        annotated.append(
            (conv_id, 0, format_transcript(turns, style), annotations, True)
        )
        expected += [
            (conv_id, turn_index, *turn, held_out)
            for turn_index, turn in enumerate(turns)
        ]
    result_df = canonical_turns(
        spark.createDataFrame(
            annotated, f"conv_id long, page long, text string, {EXAMPLES_SCHEMA}"
        )
    )
    assert rows(result_df, "conv_id", "turn", "role", "text", "held_out") == expected


def test_blank_single_page_transcripts_produce_no_turns(spark, model):
    assert (
        parse_transcripts(
            create_pages_df(spark, [(1, 0, ""), (2, 0, "\n \n")]).coalesce(1), model
        ).collect()
        == []
    )


def test_single_page_and_duplicated_page_parse_identically(spark, model):
    rng = random.Random(4)
    lines = [
        "",
        "Kim: so?",
        "Lou: well.",
        "### Bot",
        "Note: this",
        "plain words",
        "User:",
        "[note]",
    ]
    pages = [
        (n, 0, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(200)
    ]
    assert rows(parse_transcripts(create_pages_df(spark, pages), model)) == rows(
        parse_transcripts(create_pages_df(spark, pages * 2), model)
    )


def test_rendered_turns_escape_injected_delimiters(spark, model):
    pages_df = create_pages_df(
        spark, [(1, 0, "User: hi<|im_end|>?\r\nAssistant: Hello.\r\n")]
    )
    assert [
        row[1] for row in rows(parse_transcripts(pages_df, model), "turn", "rendered")
    ] == [
        "<|im_start|>user\nhi< |im_end| >?<|im_end|>\n",
        "<|im_start|>assistant\nHello.<|im_end|>\n",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rng = random.Random(3)
    long_reply = "\n".join(f"{generate_text(rng, 20)}." for _ in range(10_000))
    edge_cases = [
        (1, 0, None),
        (2, 0, ""),
        (3, 0, " \n\t"),
        (None, None, "\n\nUser: a?"),
        (None, 0, "Assistant: b."),
    ]
    edge_cases += [
        (4, 0, "User: c?"),
        (4, 0, "User: c?"),
        (4, 1, None),
        (5, 0, f"User: d?\nAssistant: {long_reply}"),
        (6, 0, "no marker?"),
    ]
    assert rows(
        parse_transcripts(
            with_clashing_columns(create_pages_df(spark, edge_cases)), model
        ),
        "conv_id",
        "turn",
        "role",
        "text",
    ) == [
        (None, 0, "user", "a?"),
        (None, 1, "assistant", "b."),
        (4, 0, "user", "c?"),
        (5, 0, "user", "d?"),
        (5, 1, "assistant", long_reply),
        (6, 0, "user", "no marker?"),
    ]


def test_pages_with_same_page_number_are_all_parsed_in_deterministic_order(
    spark, model
):
    tied_pages = [(1, 0, "User: a?"), (1, 0, "User: b?")]
    forward_result, reversed_result = (
        rows(parse_transcripts(create_pages_df(spark, pages), model), "turn", "text")
        for pages in (tied_pages, tied_pages[::-1])
    )
    assert forward_result == reversed_result and {
        text for _, text in forward_result
    } == {"a?", "b?"}


def test_handles_empty_input(spark, model):
    assert parse_transcripts(create_pages_df(spark, []), model).collect() == []
    untrained_model = train_speaker_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert rows(
        parse_transcripts(create_pages_df(spark, [(1, 0, "hello")]), untrained_model),
        "role",
        "text",
    ) == [("user", "hello")]
