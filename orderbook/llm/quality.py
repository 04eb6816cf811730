"""Rule-based quality filtering for documents and their source hosts. Uses only built-in Spark functions.

The rules catch obviously low-quality documents. If most of a host's documents fail, the rest are
assumed to be low quality too. Small samples are unreliable, so each host's failure rate is shrunk
towards a beta prior estimated from all hosts (empirical Bayes).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from orderbook.llm.corpus import (
    let,
    pack_columns,
    text_digest,
    unpack_columns,
    text_or_empty,
    with_fields,
)
from orderbook.operators.joins import lookup, sparse_lookup
from orderbook.sources.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
CAPS_OR_EXCLAMATION_PATTERN = r"[A-Z!]"
REPEAT_WINDOW = 5
# Captures the host from a URL or bare hostname, excluding scheme, user, "www.", port and path.
HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Ratios are given as percentages.

    The first two are the base rules. A document exactly at a threshold passes.
    """

    min_words: int = 10
    max_repeated_words: int = 20
    max_symbols_per_word: int = 10
    max_repeated_lines: int = 50
    max_shouting: int = 50
    min_word_length: int = 2
    max_word_length: int = 20
    max_host_failures: int = 50


DEFAULT_QUALITY_RULES = QualityRules()


def assess_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return the metrics, failed rules, host failure rate and ``kept`` flag for each ``(doc_id, text, source)`` row.

    A document is kept if it passes every rule and its host is not rejected. ``source`` is a URL or
    hostname. If it is missing, only document-level rules apply and ``host_failure_rate`` is null. Null
    or empty text has no words and fails. Long texts are not truncated. Rows with null or duplicate
    ids are reported and counted individually. Other columns are ignored, and empty input returns
    no rows.
    """
    metrics = docs.select(
        "doc_id", "text", _extract_host().alias("host"), text_digest().alias("digest")
    )
    metrics = materialise(
        with_rule_failures(with_text_metrics(metrics), rules).drop("text")
    )
    hosts = assess_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    assessed = lookup(metrics, hosts, "host", spread_by=["doc_id", "digest"]).fillna(
        {"host_rejected": False}
    )
    return assessed.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~col("host_rejected")
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return the rows that ``assess_documents`` marks as kept, with all columns unchanged."""

    def build_join_key(host: Column, digest: Column) -> Column:
        return concat(digest, coalesce(host, lit("")).cast("binary")).alias("identity")

    rejected = (
        assess_documents(docs, rules)
        .filter(~col("kept"))
        .select(build_join_key(col("host"), col("digest")))
    )
    keyed = pack_columns(docs, "doc_id", build_join_key(_extract_host(), text_digest()))
    return unpack_columns(
        sparse_lookup(
            keyed,
            materialise(rejected.distinct()),
            "identity",
            "left_anti",
            spread_by="doc_id",
        )
    )


def assess_hosts(
    metrics: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Compute ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``."""
    counts = metrics.filter(col("host").isNotNull()).groupBy("host")
    has_failures = F.size("failed_rules") > 0
    counts = materialise(
        counts.agg(
            F.count("*").alias("n_documents"), count_if(has_failures).alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(counts)
    rate = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    return counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": 100 * rate > rules.max_host_failures,
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit the beta distribution of hosts' true failure rates by the method of moments (Kleinman, 1973).

    Variance not explained by binomial noise is attributed to differences between hosts. The prior's
    effective sample size is capped at the mean number of documents per host, with a minimum of two.
    """
    size = col("n_documents").cast("double")
    failed = col("n_failed").cast("double")
    sums = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(failed * failed / size),
        F.sum(size * size),
    )
    n_hosts, n_documents, n_failed, weighted_squares, squared_sizes = sums.first()
    if n_hosts == 0:
        return 1.0, 1.0
    mean = n_failed / n_documents
    excess_variance = (
        weighted_squares - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess_variance = (
        mean * (1 - mean) * (n_documents - squared_sizes / n_documents - (n_hosts - 1))
    )
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 1e-9 * n_documents
        else float("inf")
    )
    strength = max(2.0, min(strength, n_documents / n_hosts))
    return mean * strength, (1 - mean) * strength


def with_rule_failures(
    metrics: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Add ``failed_rules`` (an array of rule names) and ``base_failed`` (whether any base rule failed)."""

    def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * col(numerator) > percent * col(denominator)

    n_words = col("n_words")
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", rules.max_repeated_words, "n_words"
        ),
        "symbols": exceeds_percent("n_symbols", rules.max_symbols_per_word, "n_words"),
        "repeated_lines": exceeds_percent(
            "n_dup_lines", rules.max_repeated_lines, "n_lines"
        ),
        "shouting": exceeds_percent("n_shouting", rules.max_shouting, "word_chars"),
        "word_length": ~col("word_chars").between(
            rules.min_word_length * n_words, rules.max_word_length * n_words
        ),
    }
    names = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    return metrics.withColumns(
        {
            "failed_rules": names,
            "base_failed": failures["too_short"] | failures["repeated_words"],
        }
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. Words are split on ASCII whitespace and are case-sensitive.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank
    lines that duplicate an earlier one, ``n_shouting`` uppercase letters and exclamation marks, and
    ``n_repeat_words`` words covered by any 5-gram that occurs more than once.
    """
    text = text_or_empty()

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_shouting": regexp_count(text, lit(CAPS_OR_EXCLAMATION_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return with_fields(
        docs,
        let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: compute_metrics(words, lines)
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting within the row avoids a shuffle and is O(n log n).

    N-grams are first sorted as longs, with a hash in the high 32 bits and the start index in the low 32.
    The few with duplicate hashes are then sorted by their words, so hash collisions do not affect the count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return (key(item) == key(get(sorted_items, i - 1))) | (
                    key(item) == key(get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(sort_array(items), find_adjacent_duplicates)

    def count_covered_words(starts: Column) -> Column:
        # The last n-gram has no successor; least() ignores the resulting null.
        widths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(widths, lit(0), lambda total, width: total + width)

    encoded_ngrams = transform(
        sequence(lit(0), F.size(words) - REPEAT_WINDOW), encode_ngram
    )
    candidates = find_duplicates(
        encoded_ngrams, key=lambda encoded: shiftright(encoded, 32)
    )
    duplicates = find_duplicates(
        transform(candidates, decode_ngram), key=lambda ngram: ngram["words"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _extract_host() -> Column:
    return nullif(trim(regexp_extract(lower("source"), HOST_PATTERN, 1)), lit(""))
