"""A training corpus from raw documents, in five stages.

Low-quality documents go, one of each group of near copies stays, documents
with benchmark passages go, personal data is hidden, and what is left is mixed
to target weights.  Every stage reads what its predecessor stored, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm import decontamination, mixing, near_duplicates, personal_data, quality_model
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    return quality_model.keep_good(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    items = read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    return decontamination.drop_contaminated(docs, items)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks; adds mix_slot, the reading order."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
