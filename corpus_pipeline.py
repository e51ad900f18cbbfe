"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves its input columns, including any extra ones. The first stage drops
null and empty texts, and later stages tolerate them. Null and duplicate IDs pass through, and
empty input produces empty output. See each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.host_quality import drop_low_quality_documents
from ordermart.llm.personal_data import mask_personal_data
from ordermart.llm.queries import plan_sequences, read_table
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table under ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholder labels and update ``n_chars``."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1,024-token sequence."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``target`` (shared scratch storage by default)
    and read back for the next stage, so losing an executor never recomputes a completed stage.
    """
    target = target or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
