"""From raw documents to packed training sequences, one stage at a time.

Each stage is written as Parquet and read again before the next one, so a lost executor never
costs more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import new_workspace
from tillbook.llm import quality_classifier, quality_rules, simhash_dedup, suffix_dedup
from tillbook.llm.queries import pack_texts, quality_model


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is like those labelled as good."""
    return quality_classifier.keep_good(docs, quality_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash_dedup.keep_first(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; a character that was cut in two goes too."""
    cut = suffix_dedup.remove_repeats(docs, whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the documents of a folder; every stage is kept in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(workspace, f"stage{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
