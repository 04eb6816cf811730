"""Score document quality with a classifier trained on positive examples and the unlabelled corpus.

Features are extracted once per text and cover character classes, word lengths and repetition. They
are vocabulary-independent, which avoids topic bias. Training (see ``positive_unlabelled``) and
scoring then read only tens of bytes per document instead of the text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from orderbook.llm.batches import to_list_array, ship_package, with_text_columns
from orderbook.llm.corpus import pack_columns, unpack_columns
from orderbook.llm.positive_unlabelled import Classifier, TrainingSet
from orderbook.llm.words import (
    ODD_MULTIPLIER,
    mix64,
    positions_within_runs,
    split_words,
    string_bytes,
)
from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging

QUALITY_THRESHOLD = 0.7
# Unlisted bytes, including all non-ASCII characters, are treated as lowercase letters.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".",
    "pauses": ",;:",
    "cries": "!?",
    "quotes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
    "spaces": " \t\r",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
    "length",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
PHRASE_WORDS = 3
# The length feature is the log-scaled word count, which saturates at 1 at this many words.
LONG_TEXT_WORDS = 2**16


def extract_features(docs: DataFrame) -> DataFrame:
    """Add ``features``: one value in [0, 1] for each of ``FEATURES``, computed only from the row's full text.

    Null or empty text yields all zeros. To train and then score, materialise the result without the text.
    An existing ``features`` column is overwritten, and empty input returns no rows.
    """
    return with_text_columns(docs, _compute_features, "features array<float>")


def train_quality_classifier(
    features_df: DataFrame, trusted: DataFrame, prior: float | None = None
) -> Classifier:
    """Train on the output of ``extract_features``, using rows whose ``doc_id`` is in ``trusted`` as positives.

    ``prior`` is the fraction of high-quality documents, and is estimated if not given. Null or unmatched
    trusted ids are ignored, and duplicate ids count once. Duplicate documents count individually, and
    rows with a null id are unlabelled. With no trusted documents, every score is 0.5.
    """
    trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    train_df = lookup(
        features_df.select("doc_id", "features"),
        trusted_ids,
        "doc_id",
        spread_by="features",
    )
    with Staging(features_df.sparkSession) as staging:
        return TrainingSet(
            staging.keep(train_df.drop("doc_id").fillna({"trusted": False})),
            len(FEATURES),
        ).fit(prior)


def score_quality(
    features_df: DataFrame, classifier: Classifier, good_from: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of high quality) and ``predicted`` to the output of ``extract_features``.

    ``predicted`` is 1 if ``score >= good_from`` and 0 otherwise. Identical texts get the same score, and null
    text is scored as empty. Existing columns with these names are overwritten, and empty input returns no rows.
    """
    ship_package(features_df.sparkSession)

    @arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(
            classifier.probabilities(
                features.flatten().to_numpy().reshape(len(features), -1)
            )
        )

    scored = features_df.withColumn("score", predict_proba("features"))
    return scored.withColumn("predicted", (col("score") >= good_from).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, classifier: Classifier, good_from: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that ``score_quality`` classifies as high quality, with all columns unchanged."""
    return unpack_columns(
        score_quality(
            extract_features(pack_columns(docs, "text")), classifier, good_from
        ).filter("predicted = 1")
    )


def _compute_features(texts: pa.Array) -> tuple[pa.Array]:
    """Compute each text's feature vector. Ratios are square-root transformed to spread out small values."""
    word_ratios, n_words = _word_ratios(texts)
    length = np.minimum(np.log1p(n_words) / np.log(LONG_TEXT_WORDS), 1)
    features = np.column_stack(
        [np.sqrt(_character_ratios(texts)), np.sqrt(word_ratios), length]
    )
    return (
        to_list_array(
            features.astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        ),
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1)
        for chars in CHARACTER_CLASSES.values()
    ]
    return (class_counts / np.maximum(np.diff(offsets), 1)).T


def _word_ratios(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word-level ratios and the word count for each text.

    The ratios cover short words, long words, consecutive duplicates, repeated words and repeated n-grams.
    """
    words = split_words(texts)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    positions = positions_within_runs(words.counts)
    hashes = words.hashes()
    ngram_hashes = hashes
    for _ in range(PHRASE_WORDS - 1):
        ngram_hashes = np.roll(ngram_hashes, 1) * ODD_MULTIPLIER + hashes

    def get_repeat_doc_indices(
        values: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        # Pack the document index into the high bits, so one sort groups equal values within each document.
        keys = np.sort(
            (doc_indices << 42 | (mix64(values) >> 22).view(np.int64))[valid_mask]
        )
        return keys[1:][np.diff(keys) == 0] >> 42

    indices_by_feature = [
        doc_indices[words.lengths <= SHORT_WORD_BYTES],
        doc_indices[words.lengths >= LONG_WORD_BYTES],
        doc_indices[(hashes == np.roll(hashes, 1)) & (positions > 0)],
        get_repeat_doc_indices(hashes, positions >= 0),
        get_repeat_doc_indices(ngram_hashes, positions >= PHRASE_WORDS - 1),
    ]
    counts = [
        np.bincount(indices, minlength=len(texts)) for indices in indices_by_feature
    ]
    return (counts / np.maximum(words.counts, 1)).T, words.counts
