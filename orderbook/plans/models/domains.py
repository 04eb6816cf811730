"""Activity domain suggestions based on text classification of order subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from orderbook.operators.classification import classify_leave_one_out
from orderbook.operators.custom_fields import get_domain_entries
from orderbook.operators.documents import get_orders
from orderbook.sources.tables import Source, open_tables


def activity_domain_suggestion(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's recorded domain, if it has exactly one, and the domain predicted from its subject.

    Predictions exclude the order's own label (leave-one-out), so they can flag incorrect entries
    as well as fill in missing ones.
    """
    tables = open_tables(spark, source)
    min_domain = F.min("activity_domain")
    max_domain = F.max("activity_domain")
    labels = (
        get_domain_entries(tables)
        .groupBy("order_id")
        .agg(when(min_domain == max_domain, min_domain).alias("domain"))
    )
    subjects = (
        get_orders(tables)
        .join(labels, "order_id", "left")
        .select("order_id", "subject", "domain")
    )
    return classify_leave_one_out(subjects.toDF("id", "text", "label")).toDF(
        "order_id", "recorded_domain", "suggested_domain"
    )
