"""Tests for toxicity text normalization, term matching and lexicon training. All insults and obfuscations are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from orderbook.llm.folding import fold
from orderbook.llm.toxicity import Lexicon, Matcher, train_lexicon, score_toxicity
from tests.compare import rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    create_documents,
)

LEXICON = Lexicon(
    {"idiot": 3.0, "loser": 3.0, "stupid*": 3.0, "trash": 3.0, "shut up": 1.0}
)


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!", "idiot"),
        ("id!ot", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id​i̶ot", "idiot"),
        ("1o$3r$$$", "loser"),
        ("5tup1d,\n tr@sh", "stupid trash"),
    ],
)
def test_obfuscated_text_normalizes_to_plain_text(disguised, plain):
    assert fold(disguised) == fold(plain)


def test_normalization_preserves_numbers_and_accents():
    assert fold("Room 455, café $5!") == " room 455 café 5 "


def test_matcher_hits_match_brute_force():
    rng = random.Random(0)
    terms = ["a", "ab*", "a b", "b a b", "A"]
    exceptions = ["a b a", "ab c"]
    matcher = Matcher(terms, exceptions)

    def find_spans(phrase, text):
        pattern = f" {phrase.lower()} ".replace("* ", "")
        return [
            (match.start(), match.start() + len(pattern))
            for match in re.finditer(f"(?={pattern})", text)
        ]

    for _ in range(300):
        text = fold(" ".join(rng.choices(["a", "b", "ab", "abc", "c", "ba"], k=25)))
        exception_spans = [
            span for phrase in exceptions for span in find_spans(phrase, text)
        ]
        expected = [
            term_index
            for term_index, term in enumerate(terms)
            for start, end in find_spans(term, text)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        ]
        assert sorted(matcher.hits(text)) == expected


def test_scores_are_length_normalized_and_ignore_exception_phrases(spark):
    filler = generate_text(random.Random(1), 298)
    texts = [
        f"1d10t {filler} stupidly",
        f"idiot {filler * 20} loser",
        "put it in the trash can",
        "trash can trash",
        "idiotic",
    ]
    scored = rows(
        score_toxicity(documents(spark, texts), LEXICON),
        "doc_id",
        "predicted",
        "toxic_terms",
        "score",
    )
    assert [row[1:3] for row in scored] == [
        (1, ["idiot", "stupid*"]),
        (0, ["idiot", "loser"]),
        (0, []),
        (1, ["trash"]),
        (0, []),
    ]
    assert scored[0][3] == pytest.approx(1 / (1 + math.exp(4 - 6)))


@pytest.mark.usefixtures("as_if_large")
def test_learns_words_and_stems_from_bounded_sample(spark):
    rng = random.Random(2)

    def generate_document(is_toxic):
        insults = [
            rng.choice(["pathogrump", f"zorb{generate_text(rng, 1)}"])
            for _ in range(3 * is_toxic)
        ]
        return " ".join([generate_text(rng, 80), *insults])

    true_labels = [int(n % 8 == 0) for n in range(1200)]
    docs_df = documents(spark, map(generate_document, true_labels))
    lexicon = train_lexicon(
        docs_df, labels(spark, enumerate(true_labels[:900])), max_documents=300
    )
    assert "pathogrump" in lexicon.weights and not any(
        term.startswith("pat") and "*" in term for term in lexicon.weights
    )
    assert [
        row[1] for row in rows(score_toxicity(docs_df, lexicon), "doc_id", "predicted")
    ][900:] == true_labels[900:]


def test_scores_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["idiot", "stupidest", "trash", "can", "shut", "up", "fine", "fine"]
    token_lists = [rng.choices(vocabulary, k=rng.randint(1, 12)) for _ in range(200)]

    def compute_expected_score(words):
        bigrams = list(zip(words, words[1:]))
        n_insults = sum(map(words.count, vocabulary[:3])) - bigrams.count(
            ("trash", "can")
        )
        return 1 / (
            1
            + math.exp(
                4
                - (3 * n_insults + bigrams.count(("shut", "up")))
                * (400 / (len(words) + 100)) ** 0.5
            )
        )

    scored = rows(
        score_toxicity(documents(spark, map(" ".join, token_lists)), LEXICON),
        "doc_id",
        "score",
    )
    assert [row[1] for row in scored] == pytest.approx(
        list(map(compute_expected_score, token_lists))
    )


def test_score_at_threshold_is_classified_as_toxic(spark):
    assert rows(
        score_toxicity(documents(spark, ["fine"]), Lexicon({}, bias=0.0)),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_trains_and_scores_with_large_lexicon(spark):
    terms = [f"{chr(0x5000 + n)}人" for n in range(2500)]
    texts = [
        f"{word} {n}"
        for word in (*terms, *(term[0] for term in terms))
        for n in range(3)
    ]
    lexicon = train_lexicon(
        documents(spark, texts), labels(spark, enumerate([1] * 7500 + [0] * 7500))
    )
    assert sorted(lexicon.weights) == terms
    assert rows(score_toxicity(documents(spark, terms), lexicon), "predicted") == [
        (1,)
    ] * len(terms)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    insults = [(n, f"you idiot, number {n}") for n in range(10, 20)]
    docs_df = with_clashing_columns(
        create_documents(
            spark, [*make_edge_case_rows(), *insults, (20, "idiot " * 100_000)]
        )
    )
    label_rows = [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 0),
        (5, 0),
        (5, 0),
        (6, 0),
        (99, 1),
        *((n, 1) for n, _ in insults),
    ]
    scored_df = score_toxicity(
        docs_df,
        train_lexicon(docs_df, with_clashing_columns(labels(spark, label_rows))),
    )
    assert (
        scored_df.filter(
            col("score").between(0, 1) & (col("label") == "theirs")
        ).count()
        == docs_df.count()
    )
    assert rows(scored_df.filter("predicted = 1 and doc_id < 20"), "doc_id") == [
        (n,) for n, _ in insults
    ]
    assert rows(
        score_toxicity(docs_df, LEXICON).filter("doc_id in (1, 2, 20)"),
        "doc_id",
        "predicted",
    ) == [(1, 0), (2, 0), (20, 1)]


def test_handles_empty_input(spark):
    lexicon = train_lexicon(documents(spark, []), labels(spark, []))
    assert lexicon.weights == {}
    assert score_toxicity(documents(spark, []), lexicon).collect() == []
    assert rows(score_toxicity(documents(spark, ["idiot"]), lexicon), "predicted") == [
        (0,)
    ]
