"""One catalogue of works over all four feeds, listing each work's repository and DOAJ copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.identifiers import doi_key
from litlake.functions.titles import is_linkable_title_key, title_key
from litlake.plans.current import load, repository_works
from litlake.plans.linkage import merged_works_job
from litlake.plans.monitoring import doaj_latest_articles
from litlake.sources.sinks import overwrite_table
from litlake.sources.storage import materialize, new_workspace


def unify_works(merged: DataFrame, copies: DataFrame) -> DataFrame:
    """Merged works with their copies, and new works for copies that belong to none.

    ``copies`` has the columns feed (``repository`` or ``doaj``), id, doi and title. Copies are first
    grouped by DOI, without one by title key where it is long enough, and else stand alone. A group
    joins every merged work of its DOI or title key, or becomes a work. So a title that many copies
    and many works share is one row on the copies' side of the join.
    """
    key = title_key(F.col("title"))
    by = F.when(F.col("doi").isNotNull(), F.struct(F.lit("doi").alias("by"), F.col("doi").alias("value")))
    by = by.when(is_linkable_title_key(key), F.struct(F.lit("title").alias("by"), key.alias("value")))
    by = by.otherwise(F.struct(F.col("feed").alias("by"), F.col("id").alias("value")))

    def ids(feed: str):
        return F.sort_array(F.collect_list(F.when(F.col("feed") == feed, F.col("id")))).alias(f"{feed}_ids")

    groups = materialize(copies.withColumn("group", by).groupBy("group").agg(F.max("title").alias("title"), ids("repository"), ids("doaj")))
    lists = ["repository_ids", "doaj_ids"]

    def of(kind: str) -> DataFrame:
        return groups.filter(F.col("group.by") == kind).select(F.col("group.value").alias(kind), F.struct(*lists).alias(f"by_{kind}"))

    works = merged.select(doi_key(F.col("doi")).alias("doi_key"), "pmid", "title", title_key(F.col("title")).alias("key"))
    joined = works.join(of("doi"), F.col("doi_key") == F.col("doi"), "left").join(of("title").withColumnRenamed("title", "same"), F.col("key") == F.col("same"), "left")
    none = F.array().cast("array<string>")
    both = [F.sort_array(F.concat(*[F.coalesce(F.col(f"by_{k}.{c}"), none) for k in ("doi", "title")])).alias(c) for c in lists]
    held = works.select(F.struct(F.lit("doi").alias("by"), F.col("doi_key").alias("value")).alias("group")).union(
        works.select(F.struct(F.lit("title").alias("by"), F.col("key").alias("value"))))
    new = groups.join(held.filter("group.value IS NOT NULL").distinct(), "group", "left_anti")
    own_doi = F.when(F.col("group.by") == "doi", F.col("group.value")).alias("doi_key")
    return joined.select("doi_key", "pmid", "title", *both).unionByName(new.select(own_doi, F.lit(None).cast("bigint").alias("pmid"), "title", *lists))


def unified_works_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring merged works, repository works and DOAJ articles together; overwrite unified_works."""
    repository = repository_works(load(spark, data_dir, "oai_records"), ("identifier", "ids", "title"))
    copies = repository.select(F.lit("repository").alias("feed"), F.col("identifier").alias("id"), F.col("ids.doi").alias("doi"), "title")
    doaj = doaj_latest_articles(spark, data_dir).select(F.lit("doaj").alias("feed"), F.col("article_id").alias("id"), "doi", "title")
    target = root or new_workspace(spark, "unified_works")
    overwrite_table(unify_works(merged_works_job(spark, data_dir), copies.unionByName(doaj)), target)
    return spark.read.parquet(target)
