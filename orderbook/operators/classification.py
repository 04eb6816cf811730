"""Leave-one-out text classification.

Naive Bayes over distinct words needs only counts. Subtracting each row's own contribution lets a
single pass replace training one model per row. Counts are stored as one row per word and label, so
neither vocabulary size nor label cardinality is limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    log1p,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from orderbook.functions.text import distinct_words
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import hot_keys

# Dirichlet smoothing: each class gets this many pseudo-counts from the corpus-wide word distribution.
SMOOTHING_WORDS = 200.0


def classify_leave_one_out(texts: DataFrame) -> DataFrame:
    """Predict each row's label from all other rows, mapping ``(id, text, label)`` to ``(id, label, suggestion)``.

    Candidate labels come from other rows that share a word with the text. If there are none, the
    suggestion falls back to the other rows' most frequent label, and is null only if all are unlabelled.
    """
    with Staging(texts.sparkSession) as staging:
        tokenised = texts.select(
            "id", "label", sort_array(distinct_words(col("text"))).alias("words")
        )
        keyed_texts = staging.keep(
            tokenised.withColumn(
                "kind", unhex(sha2(to_json(struct("label", "words")), 256))
            )
        )
        size_aggs = [
            count("*").alias("class_texts"),
            F.sum(size("words")).alias("class_words"),
        ]
        class_stats = staging.keep(
            keyed_texts.groupBy(col("label").alias("candidate")).agg(*size_aggs)
        )
        total_words = class_stats.agg(F.sum("class_words")).first()[0] or 0
        class_stats = class_stats.dropna()

        # Rows with the same words and label share a `kind` hash and the same leave-one-out counts, so score them once.
        distinct_texts = staging.keep(
            keyed_texts.groupBy("kind", "label", "words").count()
        )
        occurrences = distinct_texts.select(
            "kind",
            "label",
            "count",
            size("words").alias("n_words"),
            expr("explode(words) word"),
        )
        counts = staging.keep(_word_counts(occurrences, class_stats, staging))
        predictions = _select_best_labels(
            lookup(occurrences, counts, "word", "inner", spread_by="kind"), total_words
        )
        suggestion = coalesce("best", _leave_one_out_majority_label(class_stats))
        return materialise(
            lookup(keyed_texts, predictions, "kind", spread_by="id").select(
                "id", "label", suggestion.alias("suggestion")
            )
        )


def _leave_one_out_majority_label(class_stats: DataFrame) -> Column:
    """Return the most frequent label excluding the current row. Only the two largest classes can qualify."""

    def build_candidate(label: str, n_texts: int) -> Column:
        n_others = n_texts - col("label").eqNullSafe(label).cast("long")
        return when(
            n_others > 0, struct(n_others.alias("n_others"), lit(label).alias("label"))
        )

    top_classes = class_stats.orderBy(desc("class_texts"), desc("candidate")).take(2)
    candidates = [
        build_candidate(row.candidate, row.class_texts) for row in top_classes
    ]
    return array_max(array(*candidates))["label"] if candidates else lit(None)


def _word_counts(
    occurrences: DataFrame, class_stats: DataFrame, staging: Staging
) -> DataFrame:
    """Return word counts (``class_uses``, ``all_uses``) and class sizes per ``word`` and ``candidate`` label."""
    class_counts = occurrences.groupBy("word", col("label").alias("candidate")).agg(
        F.sum("count").alias("class_uses")
    )
    class_counts = staging.keep(class_counts)
    totals = class_counts.groupBy("word").agg(F.sum("class_uses").alias("all_uses"))
    with_class_stats = lookup(
        class_counts, class_stats, "candidate", "inner", spread_by="word"
    )
    return lookup(
        with_class_stats,
        totals,
        "word",
        "inner",
        spread_by="candidate",
        hot=hot_keys(class_counts, "word"),
    )


def _select_best_labels(word_stats: DataFrame, total_words: int) -> DataFrame:
    """Select the top-scoring label per ``kind`` as ``best``, given one row per kind, word and candidate.

    Word terms are summed as integer millionths so that floating-point summation order cannot affect ties.
    """
    own_count = col("label").eqNullSafe(col("candidate")).cast("long")
    n_words = col("n_words")
    other_occurrences = col("class_uses") - own_count
    word_term = log1p(
        other_occurrences / col("all_uses") * (total_words / SMOOTHING_WORDS)
    )
    n_other_words = col("class_words") - own_count * n_words
    class_term = log(col("class_texts") - own_count) - n_words * log1p(
        n_other_words / SMOOTHING_WORDS
    )
    return (
        word_stats.filter(other_occurrences > 0)
        .groupBy("kind", "candidate")
        .agg((F.max(class_term) + F.sum(floor(word_term * 1e6)) / 1e6).alias("score"))
        .groupBy("kind")
        .agg(max_by("candidate", struct("score", "candidate")).alias("best"))
    )
