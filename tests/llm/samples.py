"""Sample documents for tests. All texts, names, addresses and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ba", "ko", "ri", "tu", "me", "sa", "no", "vi", "dé", "fa")
# Columns that collide with the operators' output or intermediate columns, with different types and casing.
CLASHING_NAMES = (
    *(
        "row",
        "digest",
        "spread",
        "owner",
        "cluster",
        "keeper",
        "n_rows",
        "component_id",
        "n_shingles",
        "identity",
    ),
    *(
        "host",
        "kept",
        "n_words",
        "matches",
        "found",
        "Contaminated",
        "spans",
        "pii_spans",
        "SCORE",
        "predicted",
    ),
    *(
        "lang_pred",
        "label",
        "size",
        "key",
        "serial",
        "position",
        "range",
        "shard",
        "slot",
        "length",
        "ids",
        "a.b",
    ),
    *(
        "weight",
        "Rank",
        "buckets",
        "counts",
        "eligible",
        "features",
        "trusted",
        "point",
        "upper",
        "distance",
    ),
)


def generate_text(
    rng: random.Random, n_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate text from random synthetic words, making repeated 5-grams unlikely."""
    return " ".join(
        "".join(rng.choices(tuple(syllables), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, len(words) > 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents(spark, enumerate(texts))


def create_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with null language and source."""
    data = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return spark.createDataFrame(
        data, "doc_id long, text string, lang string, source string, n_chars long"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows(
    n_long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a null id, a duplicate row and one id with two texts."""
    rng = random.Random(7)
    duplicate, null_id_text, text_a, text_b = (generate_text(rng, 30) for _ in range(4))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(rng, n_long_words)),
        (5, duplicate),
        (5, duplicate),
    ]
    return [
        *rows,
        (None, null_id_text),
        (6, text_a),
        (6, text_b),
        (7, "\U0001f600 \x00 É é"),
    ]


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
