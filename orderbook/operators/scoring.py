"""Predict outcome probabilities for a year using a model trained on prior years."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from orderbook.operators.joins import lookup
from orderbook.sources.scratch import Staging, materialise
from orderbook.sources.statistics import hot_keys

N_HASHED_FEATURES = 2**12
# L2 regularisation strength, expressed as the precision of a Gaussian prior on each weight.
WEIGHT_PRECISION = 5.0
# Target encoding smoothing: at this many expected events, an id's history and the base rate have equal weight.
HISTORY_PRIOR_EVENTS = 2.0


def score_year(
    samples: DataFrame,
    year: int,
    *,
    key: str,
    outcome: str,
    inputs: Sequence[str],
    track_records: Sequence[str],
) -> DataFrame:
    """Train on the samples before ``year`` and predict a ``risk`` score for each sample in ``year``.

    Uses logistic regression. Outcomes from ``year`` onwards never leak into the scores.

    Args:
        samples: One row per ``key``, with a ``year`` column.
        year: The year to score.
        key: The id column.
        outcome: The boolean target column.
        inputs: Feature columns, numeric or categorical (string or boolean). Null and unseen values are supported.
        track_records: Id columns, such as the payer id, to target-encode using outcomes from prior years.
    """
    is_train = col("year") < year
    with Staging(samples.sparkSession) as staging:
        samples = staging.keep(
            samples.filter(col("year") <= year).withColumn(
                "label", col(outcome).cast("int")
            )
        )
        n_train, n_positive = (
            samples.filter(is_train).agg(count("*"), count_if(outcome)).first()
        )
        base_rate = (n_positive + 0.5) / (n_train + 1)
        if n_positive in (0, n_train):
            return materialise(
                samples.filter(~is_train).select(
                    key, outcome, lit(base_rate).alias("risk")
                )
            )

        encoded = samples
        for column in track_records:
            history = _encode_outcome_history(samples, column, base_rate)
            join_keys = [column, "year"]
            encoded = lookup(
                encoded,
                history,
                join_keys,
                spread_by=key,
                hot=hot_keys(samples, join_keys),
            )
        feature_cols = [*inputs, *(f"{column}_record" for column in track_records)]
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=N_HASHED_FEATURES
        )
        features = hasher.transform(staging.keep(encoded))

        estimator = LogisticRegression(
            regParam=WEIGHT_PRECISION / n_train, standardization=False, tol=1e-5
        )
        predictions = estimator.fit(features.filter(is_train)).transform(
            features.filter(~is_train)
        )
        # Round for reproducibility: the trailing digits depend on task completion order.
        risk = F.round(vector_to_array(col("probability"))[1], 6)
        return materialise(predictions.select(key, outcome, risk.alias("risk")))


def _encode_outcome_history(
    samples: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Compute the smoothed log ratio of observed to expected positives over prior years, per id and year."""
    prior_years = (
        Window.partitionBy(column)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed = F.sum("n_positive").over(prior_years)
    expected = F.sum("n_cases").over(prior_years) * base_rate
    log_ratio = log(
        (observed + HISTORY_PRIOR_EVENTS) / (expected + HISTORY_PRIOR_EVENTS)
    )
    yearly = samples.groupBy(column, "year").agg(
        count("*").alias("n_cases"), F.sum("label").alias("n_positive")
    )
    return yearly.select(column, "year", log_ratio.alias(f"{column}_record"))
