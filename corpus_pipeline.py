"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
input tables. Stages are written as Parquet and read again, so a later failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litlake.llm import exact_dedup, mixing, near_dedup, packing, quality
from litlake.llm.common import documents
from litlake.sources.storage import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality or with toxic wording."""
    return quality.keep_good(docs, quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that differ in white space only."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares."""
    return mixing.draw(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", draw_mixture),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    root = new_workspace(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
