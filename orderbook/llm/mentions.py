"""Detect mentions of PII and other identifier-like values in text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from orderbook.llm.corpus import join_by_digest, let, text_digest
from orderbook.operators.joins import apply_bloom_filter
from orderbook.sources.scratch import Staging

IDENTIFIER = "identifier"

# Quantifiers are possessive and matches are anchored to the start of a run. The results equal those of
# the plain regexes, but take linear time and no recursion, even on very long runs of letters or digits.
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # A token containing a digit. It may span punctuation and single spaces between digits.
    IDENTIFIER: r"(?<![\p{L}0-9_./@-])[A-Za-z_./@-]*+[0-9](?:[_./@-]?[A-Za-z0-9]|(?<=[0-9]) [0-9])*+",
}
KINDS = tuple(SHAPES)
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
MIN_IDENTIFIER_DIGITS = 5
CONTEXT_CHARS = 48
# Context tokens are words and the separators between a label and its value.
MARKS = "=:"
CONTEXT_TOKEN = rf"\p{{L}}++|[{MARKS}]"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct text.

    The columns are ``digest``, ``kind``, ``start``, ``end``, ``value`` and ``patterns``. Offsets are
    0-based code points, and the end is exclusive. Each kind is matched independently, leftmost first;
    a match that fails validation is dropped and not retried. An ``identifier`` is only a candidate,
    and is dropped if it overlaps a mention of another kind.
    """
    return _without_covered_candidates(_located(_matches(docs)).filter(_passes_check()))


def count_occurrences(
    docs: DataFrame, patterns: DataFrame, staging: Staging
) -> DataFrame:
    """Count the ``n_occurrences`` of each ``pattern`` across distinct texts, regardless of what follows it.

    The result may include a few extra patterns (Bloom filter false positives). To avoid shuffling
    texts for deduplication, each row is weighted by 1 / the number of copies of its text.
    """
    texts = docs.select("doc_id", "text")
    duplicate_counts = staging.keep(
        texts.groupBy(text_digest().alias("digest")).count().filter(col("count") > 1)
    )
    weight = (1 / coalesce("count", lit(1))).alias("part")
    tokenized = join_by_digest(texts, duplicate_counts).select(
        weight, _context_tokens("row.text").alias("token")
    )
    previous_tokens = array_prepend("token", lit(None).cast("string")).alias("earlier")
    bigrams = tokenized.select("part", inline(arrays_zip(previous_tokens, "token")))
    phrases = bigrams.select(
        "part", explode(array("token", _phrase("earlier", "token"))).alias("pattern")
    )
    candidates = apply_bloom_filter(phrases, "pattern", patterns.select("pattern"))
    return candidates.groupBy("pattern").agg(
        F.round(F.sum("part")).alias("n_occurrences")
    )


def _matches(docs: DataFrame) -> DataFrame:
    """Extract regex matches, splitting the text on them to get each one's preceding gap length and context."""

    def scan(kind: str, regex: str) -> Column:
        values = regexp_extract_all("text", lit(regex), 0)
        return struct(
            lit(kind).alias("kind"),
            let(values, lambda found: add_context(found, regex)).alias("found"),
        )

    def add_context(values: Column, regex: str) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    value.alias("value"),
                    length(gaps[i]).alias("gap"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        return when(size(values) > 0, let(split("text", regex), build_match_structs))

    scans = inline(array(*(scan(kind, regex) for kind, regex in SHAPES.items())))
    return (
        docs.filter(col("text").rlike("[0-9@]"))
        .select(text_digest().alias("digest"), "text")
        .select("digest", scans)
        .select("digest", "kind", posexplode("found").alias("number", "match"))
        .select("digest", "kind", "number", "match.*")
        .distinct()
    )


def _located(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest", "kind").orderBy("number")
    with_end = matches.repartition("digest").withColumn(
        "end", F.sum(col("gap") + length("value")).over(window)
    )
    start = (col("end") - length("value")).alias("start")
    return with_end.select(
        "digest", "kind", start, "end", "value", _patterns().alias("patterns")
    )


def _patterns() -> Column:
    """Return the unigrams and bigrams that directly precede a mention.

    "call me at" gives ``"at"`` and ``"me at"``. With a trailing colon, it also gives ``"at :"``.
    """

    def get_trailing_ngrams(tokens: Column) -> Column:
        third_last, second_last, last = (
            try_element_at(tokens, lit(index)) for index in (-3, -2, -1)
        )
        label_ngrams = array(
            second_last, _phrase(third_last, second_last), _phrase(second_last, last)
        )
        return when(last.isin(*MARKS), label_ngrams).otherwise(
            array(last, _phrase(second_last, last))
        )

    return F.filter(
        let(_context_tokens("before"), get_trailing_ngrams),
        lambda pattern: pattern.rlike(r"\p{L}"),
    )


def _context_tokens(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(CONTEXT_TOKEN), 0)


def _phrase(first: Column | str, second: Column | str) -> Column:
    return concat(first, lit(" "), second)


def _passes_check() -> Column:
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]+", "")
    return (
        when(kind == "ip", col("value").rlike(rf"^(?>{OCTET}\.){{3}}{OCTET}$"))
        .when(
            kind == "card",
            length(digits).between(13, 19) & call_function("luhn_check", digits),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == IDENTIFIER, length(digits) >= MIN_IDENTIFIER_DIGITS)
        .otherwise(True)
    )


def _without_covered_candidates(mentions: DataFrame) -> DataFrame:
    is_confirmed = col("kind") != IDENTIFIER
    text_window = Window.partitionBy("digest")
    previous_end = F.max(when(is_confirmed, col("end"))).over(
        text_window.orderBy("start")
    )
    next_start = F.min(when(is_confirmed, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    has_overlap = (
        (previous_end > col("start")) | (next_start < col("end"))
    ).eqNullSafe(True)
    return (
        mentions.withColumn("covered", has_overlap)
        .filter(is_confirmed | ~col("covered"))
        .drop("covered")
    )
