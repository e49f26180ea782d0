"""Approximate distinct counts with HyperLogLog++ sketches, merged map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.identifiers import doi_key
from litlake.plans.current import crossref_works, load, pubmed_works, repository_works

# Relative standard deviation of the sketches: keeps estimates well inside 5% of the truth.
SKETCH_RSD = 0.01


def approx_distinct_dois_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct lower-cased DOIs per publisher over every landed Crossref row."""
    items = load(spark, data_dir, "crossref_items").filter(F.col("doi").isNotNull())
    return items.groupBy("publisher").agg(
        F.approx_count_distinct(doi_key(F.col("doi")), SKETCH_RSD).cast("double").alias("approx_dois")
    )


def approx_title_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-empty title keys of each current work table."""
    feeds = {
        "crossref": crossref_works(load(spark, data_dir, "crossref_items"), ("doi", "normalized_title")),
        "pubmed": pubmed_works(load(spark, data_dir, "pubmed_articles"), ("pmid", "normalized_title")),
        "repository": repository_works(load(spark, data_dir, "oai_records"), ("identifier", "normalized_title")),
    }
    parts = []
    for source, df in feeds.items():
        keys = df.filter(F.col("normalized_title") != F.lit(""))
        parts.append(keys.agg(F.approx_count_distinct("normalized_title", SKETCH_RSD).cast("double").alias("approx_keys")).select(
            F.lit(source).alias("source"), "approx_keys"
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
