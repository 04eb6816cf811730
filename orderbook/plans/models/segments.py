"""Customer segmentation by ordering behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
)

from orderbook.functions.documents import is_third_party_funded
from orderbook.functions.money import total
from orderbook.operators.documents import get_live_orders
from orderbook.sources.scratch import materialise
from orderbook.sources.tables import Source, open_tables

MIN_PARTITIONS = 8
CUSTOMERS_PER_PARTITION = 1_000_000


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 6
) -> DataFrame:
    """Cluster customers with live orders using k-means on order count, amount and third-party funding.

    Segments are numbered by ascending total order amount.
    """
    customers = materialise(
        get_live_orders(open_tables(spark, source))
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            total("total_amount").alias("ordered"),
            (count_if(is_third_party_funded()) / count("*")).alias("funded_share"),
        )
    )
    n_customers = customers.count()
    if n_customers == 0:
        return customers.withColumn("segment", lit(0))

    feature_cols = log1p(greatest("ordered", lit(0))), log1p("n_orders"), "funded_share"
    features_df = customers.withColumn("point", array_to_vector(array(*feature_cols)))
    # Initial centroids are sampled per partition, so deterministic partitioning makes runs reproducible.
    training_df = features_df.repartition(
        max(MIN_PARTITIONS, n_customers // CUSTOMERS_PER_PARTITION), "customer_id"
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=segments, seed=0, tol=0.01, solver="row")
    model = Pipeline(stages=[scaler, k_means]).fit(
        training_df.sortWithinPartitions("customer_id")
    )

    centroids = model.stages[-1].clusterCenters()
    clusters_by_amount = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(clusters_by_amount), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
