"""Pipeline that builds a training mix from raw documents by filtering, deduplicating, redacting and resampling them.

Each stage takes a session, the output of the previous stage, and the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns, including extra
ones. Null and empty texts pass the filters but are excluded from the mix because they contribute no words.
Nulls in other columns are preserved, the second stage removes duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.llm import jobs
from rowsieve.llm.decontamination import drop_contaminated
from rowsieve.llm.mixing import assign_round_robin_weights, mix_sources
from rowsieve.llm.near_duplicates import drop_near_duplicates
from rowsieve.llm.secret_scan import redact_secrets
from rowsieve.llm.toxicity import drop_toxic
from rowsieve.plans.storage import unique_shared_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs,
        jobs.train_toxicity_model(spark, sf_dir),
        threshold=jobs.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a 5-word shingle similarity of at least 0.8, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the modified documents."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources toward their target weights, emitting each document at most twice, numbered by ``copy``."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS), **jobs.MIX_SETTINGS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    staging_dir = unique_shared_path(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
