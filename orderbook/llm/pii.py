"""Detect and mask PII by bootstrapping from context patterns. Uses only built-in Spark functions.

Seed values are detected by format (email and IP addresses, card numbers, international phone numbers)
or by a preceding label such as "password =". The words preceding each identifier-like value are its
patterns. Patterns and values form a bipartite graph over which confidence is propagated iteratively
(based on Agichtein and Gravano, "Snowball", 2000). A pattern that mostly precedes known PII raises the
confidence of its other values, such as a national phone number after "call me at", and those values
in turn raise the confidence of other patterns.

In a corpus with few other numbers, the values after "the" and "of" are mostly known PII too. Unlike
"call me at", these words rarely precede a value at all, so each pattern is first counted across the
whole corpus and filtered by selectivity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    exp,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from orderbook.llm.corpus import join_by_digest, let, unpack_columns
from orderbook.llm.mentions import IDENTIFIER, KINDS, count_occurrences, find_mentions
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import find_hot_keys

# Labels that indicate a secret or an ID number, in context pattern format.
LABELS = (
    *("access key", "account number", "api key", "iban", "passport number"),
    *("password :", "password =", "secret =", "ssn", "token :", "token ="),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how aggressively to generalise from the seed values.

    Attributes:
        max_steps: Maximum number of propagation steps from a seed. 0 detects only the seeds.
        min_confidence: Minimum confidence a pattern needs to propagate to its values.
        unseen_values: Pseudocount of zero-confidence values added to each pattern, to discount low support.
        min_selectivity: Minimum fraction of a pattern's occurrences that must be followed by a value.
        decay: Factor applied to confidence at each step, to limit semantic drift.
        seeds: Identifiers known to be PII. A pattern that covers most known identifiers of one shape
            propagates to all its other values of that shape, regardless of how many there are.
        labels: Patterns whose values are treated as seeds.
    """

    max_steps: int = 3
    min_confidence: float = 0.6
    unseen_values: int = 2
    min_selectivity: float = 0.2
    decay: float = 0.9
    seeds: tuple[str, ...] = ()
    labels: tuple[str, ...] = LABELS


DEFAULT_BOOTSTRAP = BootstrapConfig()


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Add ``pii_spans``: structs of ``kind``, ``start``, ``end`` and ``confidence``, sorted by kind and start.

    The kinds are email, ip, card, phone and identifier (detected from context). Spans of the first
    four kinds may overlap. Null or empty text yields an empty array. Duplicate rows get the same spans
    and add no evidence, since only distinct values count. Long texts are not truncated, and empty input
    returns no rows. Other columns do not affect detection, and an existing ``pii_spans`` is overwritten.
    """
    joined = join_by_digest(docs, _find_spans_by_digest(docs, config))
    return unpack_columns(joined, pii_spans=coalesce("spans", array()))


def mask_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP,
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. No rows are dropped, and texts without
    PII, including nulls, are unchanged. If ``length_column`` exists, it is updated for each masked text.
    """
    joined = join_by_digest(docs, _find_spans_by_digest(docs, config))
    joined = joined.withColumn(
        "masked",
        when(col("spans").isNotNull(), _mask_spans(col("row.text"), col("spans"))),
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_column in docs.columns:
        row = row.withField(
            length_column, coalesce(F.length("masked"), col("row")[length_column])
        )
    return unpack_columns(joined.withColumn("row", row))


def discover_values(
    edges: DataFrame, config: BootstrapConfig, staging: Staging
) -> DataFrame:
    """Return the ``confidence`` of each non-seed ``value`` that is supported by a reliable pattern.

    ``edges`` is the output of ``build_pattern_graph``. Confidences never decrease, so they have
    converged once their sum stops changing.
    """
    hot_patterns, hot_values = find_hot_keys(edges, ["pattern", "value"])
    values = edges.select("value", lit(0.0).alias("confidence")).limit(0)
    total = None
    reliability = least(greatest("precision", "coverage"), lit(0.999))
    for _ in range(config.max_steps):
        precisions = _compute_pattern_precision(
            lookup(edges, values, "value", spread_by="pattern", hot=hot_values), config
        )
        candidates = lookup(
            edges.filter(~col("is_seed")),
            precisions,
            "pattern",
            spread_by="value",
            hot=hot_patterns,
        )
        accepted = candidates.filter(reliability >= config.min_confidence)
        error_prob = exp(_exact_sum(log1p(-reliability)))
        values = staging.keep(
            accepted.groupBy("value").agg(
                (config.decay * (1 - error_prob)).alias("confidence")
            )
        )
        if total == (total := values.agg(_exact_sum(col("confidence"))).first()[0]):
            break
    return values


def build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame,
    config: BootstrapConfig,
    staging: Staging,
) -> DataFrame:
    """Build the edges from each selective ``pattern`` to each ``value`` after it, with ``is_seed`` and ``coverage``.

    Coverage is the fraction of known identifiers of the value's shape that follow the pattern, or null if
    none do. Format-detected seeds are excluded: all of them are already known, so a matching shape is no evidence.
    """
    pairs = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = staging.keep(pairs.groupBy("pattern", "value").count())
    # A pattern with a single value has no other values to propagate confidence to.
    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("n_values"), F.sum("count").alias("n_mentions")
    )
    pattern_stats = pattern_stats.filter(col("n_values") > 1)
    pattern_counts = pattern_stats.join(
        count_occurrences(docs, pattern_stats, staging), "pattern"
    )
    selective_patterns = staging.keep(
        pattern_counts.filter(
            col("n_mentions") >= config.min_selectivity * col("n_occurrences")
        )
    )

    shape = regexp_replace("value", "[A-Za-z0-9]", "x").alias("shape")
    hot_patterns, hot_values = find_hot_keys(edges, ["pattern", "value"])
    edges = lookup(
        edges,
        selective_patterns,
        "pattern",
        "left_semi",
        spread_by="value",
        hot=hot_patterns,
    )
    edges = lookup(edges, seeds, "value", spread_by="pattern", hot=hot_values)
    edges = staging.keep(
        edges.select(
            "pattern", "value", shape, "by_form", isnotnull("by_form").alias("is_seed")
        )
    )

    seed_counts = (
        seeds.filter(~col("by_form")).groupBy(shape).agg(count("*").alias("n_known"))
    )
    shape_stats = edges.filter(~col("by_form")).groupBy("pattern", "shape").count()
    coverage = (col("count") / (col("n_known") + config.unseen_values)).alias(
        "coverage"
    )
    shape_stats = lookup(shape_stats, seed_counts, "shape", spread_by="pattern").select(
        "pattern", "shape", coverage
    )
    return staging.keep(
        lookup(edges, shape_stats, ["pattern", "shape"], spread_by="value")
    )


def _compute_pattern_precision(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    confidence = when(col("is_seed"), 1.0).otherwise(coalesce("confidence", lit(0.0)))
    precision = _exact_sum(confidence) / (count("*") + config.unseen_values)
    return scored_edges.groupBy("pattern").agg(precision.alias("precision"))


def _exact_sum(value: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order and threshold checks are deterministic."""
    return F.sum(F.round(value * 1e6).cast("long")) / 1e6


def _find_spans_by_digest(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``spans`` for each ``digest`` with PII. Each array's size is bounded by its text's length."""
    is_format_match = col("kind") != IDENTIFIER
    full_confidence = lit(1.0).alias("confidence")
    has_label = exists("patterns", lambda pattern: pattern.isin(*config.labels))
    with Staging(docs.sparkSession) as staging:
        mentions = staging.keep(find_mentions(docs))
        seeds = mentions.filter(
            is_format_match | has_label | col("value").isin(*config.seeds)
        )
        seeds = staging.keep(
            seeds.groupBy("value").agg(bool_or(is_format_match).alias("by_form"))
        )
        if config.max_steps:
            edges = build_pattern_graph(docs, mentions, seeds, config, staging)
            values = seeds.select("value", full_confidence).union(
                discover_values(edges, config, staging)
            )
        else:
            values = seeds.filter(~col("by_form")).select("value", full_confidence)
        identifiers = lookup(
            mentions.filter(~is_format_match),
            values,
            "value",
            "inner",
            spread_by=["digest", "start"],
        )
        pii_mentions = (
            mentions.filter(is_format_match)
            .select("*", full_confidence)
            .unionByName(identifiers)
        )
        rank = array_position(lit(list(KINDS)), col("kind"))
        ranked_span = struct(
            rank, struct("kind", "start", "end", "confidence").alias("span")
        )
        spans = sort_array(collect_list(ranked_span))["span"].alias("spans")
        return materialise(pii_mentions.groupBy("digest").agg(spans))


def _mask_spans(text: Column, spans: Column, spans_per_chunk: int = 256) -> Column:
    """Replace the spans in ``text`` with tags, merging any overlaps.

    With starts and ends sorted independently, unmasked text lies between an end and the next start.
    Indexing by code point takes a linear scan, so the text is first split into chunks of several spans.
    """

    def tag_span(span: Column) -> Column:
        tag = concat(lit("["), upper(span["kind"]), lit("]"))
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            tag.alias("tag"),
        )

    def build_masked_text(tags: Column, ends: Column) -> Column:
        def mask_chunk(first: Column) -> Column:
            last = least(first + spans_per_chunk, size(tags)) - 1

            def mask_segment(chunk: Column, i: Column) -> Column:
                length = tags[i]["start"] - ends[i]
                prefix = chunk.substr(ends[i] - ends[first] + 1, length)
                return when(length >= 0, concat(prefix, tags[i]["tag"]))

            return let(
                text.substr(ends[first] + 1, tags[last]["start"] - ends[first]),
                lambda chunk: transform(
                    sequence(first, last), lambda i: mask_segment(chunk, i)
                ),
            )

        segments = flatten(
            transform(
                sequence(lit(0), size(tags) - 1, lit(spans_per_chunk)), mask_chunk
            )
        )
        return concat(array_join(segments, ""), substr(text, ends[size(tags)] + 1))

    sorted_ends = array_prepend(sort_array(spans["end"]), 0)
    return let(
        sort_array(transform(spans, tag_span)),
        lambda tags: let(sorted_ends, lambda ends: build_masked_text(tags, ends)),
    )
