"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: texts without a recognised
language go, then exact copies, near copies and texts with benchmark passages,
and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from venuelens.llm.staging import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts whose language the classifier, trained on the labelled documents, accepts."""
    return language_id.drop_rejected(docs, language_id.fit_languages(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_equal_texts(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near deduplication", keep_dissimilar_texts),
    ("benchmark decontamination", keep_uncontaminated_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
