"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All but the last preserve the input schema, including any extra columns. Texts are never
truncated, and empty input produces empty output. See the operators in ``orderbook.llm`` for how
nulls, ties and duplicate rows are handled. ``assemble_sequences`` converts the result to one row per sequence.
"""

from pyspark.sql import DataFrame, SparkSession

from orderbook.llm.corpus import read_table
from orderbook.llm.decontamination import drop_contaminated
from orderbook.llm.near_duplicates import drop_near_duplicates
from orderbook.llm.packing import packing_layout
from orderbook.llm.pii import mask_personal_data
from orderbook.llm.quality import filter_by_quality_rules
from orderbook.sources.scratch import Staging, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected host."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. No rows are dropped, and rows without PII are unchanged."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence, offset and token ``ids``. A null or empty text becomes one end token."""
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor recomputes at most one stage. A stage's temporary files are deleted when it finishes.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Staging(spark) as staging:
        for _, stage in cleaning_stages:
            with scratch_scope(spark):
                docs = staging.keep(stage(spark, docs, sf_dir))
        # Packing materialises its chunks, so its result does not depend on these staged outputs.
        return last_stage(spark, docs, sf_dir)
