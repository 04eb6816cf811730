"""Score toxicity with a weighted lexicon, which can be written by hand or learned from labels.

Texts and terms are both normalised with ``fold``, and a single Aho-Corasick pass finds all terms and
exception phrases. Match weights are summed, scaled for text length and interpreted as log odds.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    split,
    substring,
    trim,
    when,
)

from orderbook.llm.batches import with_text_columns
from orderbook.llm.corpus import balanced_sample
from orderbook.llm.folding import fold
from orderbook.sources.scratch import scratch_scope, materialise

# Harmless phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "clown fish",
    "circus clown",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "keep it simple stupid",
    "soap scum",
    "trash bag",
    "trash can",
)
MAX_TRAINING_DOCUMENTS = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Drop a stem if one longer term covers this fraction of its toxic texts, e.g. "path*" in favour of "pathetic".
NARROWER_TERM_COVERAGE = 0.7
# Candidate term thresholds: minimum number of toxic texts, and minimum ratio of toxic to clean frequency.
MIN_TOXIC_TEXTS = 3
MIN_ENRICHMENT = 3
# Elastic net penalties on each weight and half its square, in log-likelihood units. L1 keeps most candidate
# weights at zero, and L2 spreads weight across all terms supported by the training data.
L1_PENALTY = 0.1
L2_PENALTY = 0.1
FITTING_SWEEPS = 25


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which matches are ignored.

    A term is a word or phrase, and a trailing ``*`` makes it a prefix match. Its weight is the amount
    one match adds to the log odds of a 300-word text. ``bias`` is the log odds with no matches.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 if score >= 0.5) and the distinct ``toxic_terms`` matched.

    Scoring uses only the text. Null, empty or wordless texts have no matches and are scored on the
    bias alone. Long texts are not truncated, and duplicate rows get the same score. Existing columns
    with these names are overwritten. Empty input returns no rows.
    """
    terms = list(lexicon.weights)
    weights = np.array(list(lexicon.weights.values()), float)
    bias = lexicon.bias
    matcher = docs.sparkSession.sparkContext.broadcast(
        Matcher(terms, lexicon.exceptions)
    )

    def score_batch(texts: pa.Array) -> tuple:
        normalised_texts = list(map(fold, texts.to_pylist()))
        hits = list(map(matcher.value.hits, normalised_texts))
        scores = _sigmoid(
            bias
            + np.array([weights[term_ids].sum() for term_ids in hits])
            * _length_scales(normalised_texts)
        )
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            [sorted({terms[i] for i in term_ids}) for term_ids in hits],
        )

    return with_text_columns(
        docs, score_batch, "score double, predicted int, toxic_terms array<string>"
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Learn terms and weights from at most ``max_documents`` of the ``(doc_id, toxic)`` labels.

    Spark selects the words and stems that distinguish toxic from clean texts. A logistic regression
    with non-negative weights is then fitted to the resulting sparse document-term matrix.
    Null ids and labels are ignored, texts are deduplicated, and an id with several texts uses the
    lexicographically greatest. The lexicon is empty unless both classes have examples.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = balanced_sample(
            labels.select("doc_id", col("toxic").cast("boolean").alias("label")),
            max_documents,
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        texts = (
            labelled.groupBy(*sampled_labels.columns)
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
            .distinct()
        )
        normalised = with_text_columns(
            texts, lambda batch: [list(map(fold, batch.to_pylist()))], "folded string"
        )
        examples = materialise(
            normalised.select("label", "label_rows", col("folded").alias("text"))
        )

        terms = _rank_discriminative_terms(examples)
        find_hits = partial(
            _find_hits,
            docs.sparkSession.sparkContext.broadcast(Matcher(terms, exceptions)),
        )
        features = with_text_columns(
            examples, find_hits, "terms array<long>, densities array<double>"
        )
        bias, weights = _fit_weights(features.drop("text").toArrow(), len(terms))
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight
    }
    return Lexicon(term_weights, bias, exceptions)


class Matcher:
    """Aho-Corasick automaton for a lexicon's terms and exceptions. Spaces in its keys enforce word boundaries."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]) -> None:
        term_ids_by_key: dict[str, list[int | None]] = {}
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            key = fold(phrase).rstrip() if phrase.endswith("*") else fold(phrase)
            if key.strip():
                term_ids_by_key.setdefault(key, []).append(term_id)
        self._automaton = ahocorasick.Automaton()
        for key, term_ids in term_ids_by_key.items():
            self._automaton.add_word(key, (len(key), term_ids))
        self._automaton.make_automaton()

    def hits(self, normalised_text: str) -> list[int]:
        """Return the term index of each match in a normalised text, excluding matches inside exception phrases."""
        matches = self._automaton.iter(normalised_text) if len(self._automaton) else ()
        spans = [
            (end - length, end, term_id)
            for end, (length, term_ids) in matches
            for term_id in term_ids
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            term_id
            for start, end, term_id in spans
            if max_ends[bisect_right(starts, start)] < end
        ]


def _length_scales(normalised_texts: Sequence[str]) -> np.ndarray:
    """Return each text's length normalisation factor, which is 1 at 300 words.

    The square root follows the standard deviation of chance matches. The offset stops a single
    match from dominating the score of a short text.
    """
    return np.sqrt(
        400 / (np.array([text.count(" ") - 1 for text in normalised_texts]) + 100)
    )


def _rank_discriminative_terms(examples: DataFrame) -> list[str]:
    """Rank words and stems by the log-likelihood ratio of their counts in toxic and clean texts."""
    words = examples.select(
        "label", explode(array_distinct(split(trim("text"), " "))).alias("word")
    )
    toxic, clean = col("toxic"), col("clean")
    count_aggs = [
        count_if("label").alias("toxic"),
        count_if(~col("label")).alias("clean"),
    ]
    counts = materialise(words.groupBy("word").agg(*count_aggs))
    sum_aggs = [F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")]
    total_toxic, total_clean = counts.agg(*sum_aggs).first()
    if not total_toxic or not total_clean:
        return []

    def compute_llr_component(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0)

    stems = (
        when(F.length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    )
    terms = (
        counts.withColumn("term", explode(array("word", *stems)))
        .filter(col("term") != "")
        .groupBy("term")
    )
    is_enriched = (toxic >= MIN_TOXIC_TEXTS) & (
        toxic / total_toxic >= MIN_ENRICHMENT * clean / total_clean
    )
    llr_desc = (
        compute_llr_component(toxic, total_toxic)
        + compute_llr_component(clean, total_clean)
    ).desc()
    ranked = terms.agg(*sum_aggs).filter(is_enriched).orderBy(llr_desc, desc("term"))
    return _drop_broad_stems({row.term: row.toxic for row in ranked.collect()})


def _drop_broad_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    broad_stems = set()
    for term, count in toxic_counts.items():
        stems = {f"{term.rstrip('*')[:length]}*" for length in STEM_LENGTHS} - {term}
        broad_stems |= {
            stem
            for stem in stems
            if count >= NARROWER_TERM_COVERAGE * toxic_counts.get(stem, 0)
        }
    return [term for term in toxic_counts if term not in broad_stems]


def _find_hits(matcher: Broadcast, texts: pa.Array) -> tuple[Sequence, Sequence]:
    normalised_texts = texts.to_pylist()
    term_counts = (
        np.unique(np.array(matcher.value.hits(text), np.int64), return_counts=True)
        for text in normalised_texts
    )
    term_ids, counts = zip(*term_counts, strict=True)
    return term_ids, [
        count * scale
        for count, scale in zip(counts, _length_scales(normalised_texts), strict=True)
    ]


def _fit_weights(examples: pa.Table, n_terms: int) -> tuple[float, np.ndarray]:
    """Fit by coordinate descent with damped Newton steps, reweighting examples to the original class distribution."""
    is_toxic = examples["label"].to_numpy().astype(np.int64)
    inverse_sampling_rates = (
        examples["label_rows"].to_numpy() / np.bincount(is_toxic)[is_toxic]
    )
    sample_weights = inverse_sampling_rates / inverse_sampling_rates.min(initial=np.inf)
    term_ids, densities = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "densities")
    )
    term_order = np.argsort(term_ids, kind="stable")
    hits_by_term = np.split(
        term_order, np.searchsorted(term_ids[term_order], np.arange(1, n_terms))
    )
    example_ids = np.repeat(
        np.arange(len(is_toxic)), pc.list_value_length(examples["terms"]).to_numpy()
    )

    def compute_gradient_and_hessian(
        rows: np.ndarray | slice, values: np.ndarray | float
    ) -> tuple[float, float]:
        probs = _sigmoid(bias + term_logits[rows])
        weighted_values = sample_weights[rows] * values
        return weighted_values @ (probs - is_toxic[rows]), (
            weighted_values * values
        ) @ (probs * (1 - probs))

    bias, weights, term_logits = (
        Lexicon.bias,
        np.zeros(n_terms),
        np.zeros(len(is_toxic)),
    )
    for _ in range(FITTING_SWEEPS):
        # Most weights are zero and would stay zero, so skip them using one vectorised gradient check.
        residuals = sample_weights * (_sigmoid(bias + term_logits) - is_toxic)
        should_update = (
            np.bincount(term_ids, residuals[example_ids] * densities, n_terms)
            < -L1_PENALTY
        )
        for term_id in np.flatnonzero((weights > 0) | should_update):
            hits = hits_by_term[term_id]
            gradient, hessian = compute_gradient_and_hessian(
                example_ids[hits], densities[hits]
            )
            gradient += L1_PENALTY + L2_PENALTY * weights[term_id]
            step = max(
                min(-gradient / (hessian + L2_PENALTY), 2.0), -2.0, -weights[term_id]
            )
            weights[term_id] += step
            term_logits[example_ids[hits]] += step * densities[hits]
        gradient, hessian = compute_gradient_and_hessian(slice(None), 1.0)
        bias -= float(np.clip(gradient / (hessian + 1), -1, 1))
    return round(bias, 6), weights.round(6)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
