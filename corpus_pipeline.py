"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.common import saved
from streamkit.llm.decontaminate import contaminated
from streamkit.llm.near_duplicates import near_duplicates
from streamkit.llm.quality import quality_scores
from streamkit.llm.repeated_lines import without_repeated_lines
from streamkit.llm.sentence_pieces import default_model, encoded


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the documents whose id is in ``rejected``; null is an id like others."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_rejected"]), "left_anti")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if it had no labels to learn from."""
    scores = quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    # without labels every score is exactly 0.5, which says nothing about a text
    return without(docs, scores.where("predicted = 0 and score <> 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more; ``n_chars`` follows the text.

    A document of which no word is left goes too; one that had no words before stays.
    """
    result = without_repeated_lines(docs)
    deleted = F.col(result.columns[-1])
    left = result.where((deleted == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, found.where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encoded(docs, default_model())


STAGES = [
    ("quality", drop_poor_texts),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
