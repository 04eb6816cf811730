"""Language identification with one unigram model per language over a fixed public vocabulary.

Each language is modelled as a probability distribution over subword pieces. A word's probability is
summed over all its segmentations, so no particular tokenization biases the result towards one language.
The probabilities are fitted by expectation maximisation (EM), with one Spark job per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from orderbook.llm.batches import to_list_array, weighted_slices, with_text_columns
from orderbook.llm.corpus import balanced_sample
from orderbook.llm.lattice import STRETCH_BYTES, Lattice, ChunkedLattice, Vocabulary
from orderbook.llm.tokens import read_pieces, resolve_vocabulary_path
from orderbook.llm.words import SPACE, sizes_to_bounds, split_words, string_bytes
from orderbook.sources.scratch import scratch_scope, materialise

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_TRAINING_DOCUMENTS = 10_000
FITTING_STEPS = 3
# Additive smoothing for piece counts, so that no text has zero probability in any language.
PSEUDO_COUNT = 0.001
# Each distinct word is scored once per slice, so large slices save work.
SLICE_BYTES = 8 * 2**20
LATTICE_CELLS = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters for each language. Uses 200 KB per language with the default vocabulary."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # Shape: (n_pieces, n_languages).


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

    Predictions use only the text. Texts that are null or contain no letters get ``und`` with a score of 0,
    as do all texts if no languages were fitted. Ties are broken alphabetically. Long texts are not
    truncated, and duplicate rows get the same prediction. Input columns with the same names as the
    output columns are replaced, and empty input returns no rows.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs,
        lambda texts: _predict_languages(profiles_bc.value, texts),
        schema,
        SLICE_BYTES,
    )


def fit_language_profiles(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    vocabulary_file: str | None = None,
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` on at most ``max_documents`` full texts, balanced across languages.

    Rows with a null id or language are ignored. If an id has several texts, the lexicographic maximum is used.
    """
    vocabulary = Vocabulary(
        read_pieces(resolve_vocabulary_path(vocabulary_file, VOCABULARY_FILE))
    )
    with scratch_scope(docs.sparkSession):
        labelled = docs.select(
            "doc_id", col("lang").cast("string").alias("label"), "text"
        )
        sample = balanced_sample(labelled, max_documents)
        examples = labelled.join(broadcast(sample), ["doc_id", "label"]).groupBy(
            "doc_id", "label"
        )
        words = with_text_columns(
            examples.agg(F.max("text").alias("text")),
            _split_word_lists,
            "words array<string>",
        )
        word_counts = materialise(
            words.select("label", explode("words").alias("word"))
            .groupBy("label", "word")
            .count()
        )

        doc_counts = dict(
            sample.join(word_counts.select("label").distinct(), "label")
            .drop("doc_id")
            .distinct()
            .collect()
        )
        languages = sorted(doc_counts)
        uniform = np.full(
            (len(vocabulary.pieces), len(languages)),
            -np.log(len(vocabulary.pieces)),
            np.float32,
        )
        profiles = LanguageProfiles(
            vocabulary,
            languages,
            np.log([doc_counts[lang] for lang in languages]),
            uniform,
        )
        for _ in range(FITTING_STEPS if languages else 0):
            profiles = _run_em_step(profiles, word_counts)
    return profiles


def _run_em_step(
    profiles: LanguageProfiles, word_counts: DataFrame
) -> LanguageProfiles:
    """Run one EM iteration over ``(label, word, count)`` rows."""
    profiles_bc = word_counts.sparkSession.sparkContext.broadcast(profiles)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageProfiles = profiles_bc.value
        piece_counts = np.zeros(model.log_probabilities.shape)
        for batch in batches:
            for lang in pc.unique(batch["label"]).to_pylist():
                lang_rows = batch.filter(pc.equal(batch["label"], lang))
                lang_idx = model.languages.index(lang)
                for lattice, word_idx in _lattices(model, lang_rows["word"]):
                    counts = lang_rows["count"].to_numpy()[word_idx]
                    piece_counts[:, lang_idx] += lattice.expected_counts(
                        model.log_probabilities[:, lang_idx], counts
                    )
        yield pa.record_batch(
            [*np.nonzero(piece_counts), piece_counts[piece_counts != 0]],
            ["piece", "language", "uses"],
        )

    expected_counts = word_counts.mapInArrow(
        run_e_step, "piece long, language long, uses double"
    )
    totals = expected_counts.groupBy("piece", "language").sum("uses").toArrow()
    profiles_bc.destroy()
    piece_ids, lang_idx, piece_counts = (column.to_numpy() for column in totals.columns)
    counts = np.full(profiles.log_probabilities.shape, PSEUDO_COUNT)
    counts[piece_ids, lang_idx] += piece_counts
    return replace(
        profiles,
        log_probabilities=np.log(counts / counts.sum(axis=0)).astype(np.float32),
    )


def _predict_languages(
    profiles: LanguageProfiles, texts: pa.Array
) -> tuple[list[str], np.ndarray]:
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = split_words(texts)
    encoded = words.strings().dictionary_encode()
    word_scores = np.zeros((len(encoded.dictionary), len(profiles.languages)))
    for lattice, word_idx in _lattices(profiles, encoded.dictionary):
        word_scores[word_idx] = lattice.log_likelihoods(profiles.log_probabilities)

    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    word_ids = encoded.indices.to_numpy()
    log_likelihoods = np.column_stack(
        [
            np.bincount(text_idx, scores[word_ids], len(texts))
            for scores in word_scores.T
        ]
    )
    log_joint = log_likelihoods + profiles.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predictions = np.array(profiles.languages, object)[log_joint.argmax(axis=1)]
    return (
        np.where(has_letter, predictions, UNDETERMINED).tolist(),
        posterior * has_letter,
    )


def _lattices(
    profiles: LanguageProfiles, words: pa.Array
) -> Iterator[tuple[Lattice | ChunkedLattice, np.ndarray]]:
    """Yield bounded-size lattices over the space-prefixed words, each with the indices of the words it covers."""
    max_bytes = LATTICE_CELLS // (len(profiles.languages) + 4)
    is_long = pc.binary_length(words).to_numpy() >= STRETCH_BYTES
    for mask, make_lattice in (
        (~is_long, Lattice),
        (is_long, partial(ChunkedLattice, max_bytes=max_bytes)),
    ):
        data, bounds = string_bytes(words.filter(mask))
        data = np.insert(data, bounds[:-1], SPACE)
        sizes = np.diff(bounds) + 1
        word_idx = np.flatnonzero(mask)
        starts = sizes_to_bounds(sizes)
        for batch in weighted_slices(sizes, max_bytes):
            yield make_lattice(
                profiles.vocabulary, data[starts[batch.start] :], sizes[batch]
            ), word_idx[batch]


def _split_word_lists(texts: pa.Array) -> tuple[pa.Array]:
    words = split_words(texts)
    return (to_list_array(words.strings().cast(pa.string()), words.bounds),)
