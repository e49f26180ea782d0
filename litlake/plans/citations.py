"""Citation graph analytics: PageRank, connected components and approximate top-cited DOIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.functions.identifiers import doi_key
from litlake.operators.graph import connected_components, pagerank
from litlake.plans.catalog import _crossref, citation_edges
from litlake.plans.current import CURRENT_CROSSREF_SQL
from litlake.sources.storage import materialize

# Size of the top-cited report.
TOP_CITED = 100


def citation_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the DOI citation graph: lower-cased current DOIs plus every cited key;
    distinct lower-cased (citing, cited) edges without self-loops."""
    cited_by = materialize(citation_edges(spark, data_dir).select("citing_doi", "cited_doi_key"))
    edges = cited_by.select(doi_key(F.col("citing_doi")).alias("src"), F.col("cited_doi_key").alias("dst"))
    edges = edges.filter(F.col("src") != F.col("dst")).distinct()
    works = _crossref(spark, data_dir, ("doi",)).select(doi_key(F.col("doi")).alias("node"))
    nodes = works.unionByName(cited_by.select(F.col("cited_doi_key").alias("node"))).distinct()
    return nodes, edges


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every DOI of the citation graph (ranks sum to 1)."""
    nodes, edges = citation_graph(spark, data_dir)
    return pagerank(nodes, edges).select(F.col("node").alias("doi_key"), "rank")


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected connected components of the citation graph, labelled by their smallest DOI key."""
    nodes, edges = citation_graph(spark, data_dir)
    labels = connected_components(nodes, edges).withColumnRenamed("node", "doi_key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="component", how="inner").select("doi_key", "component", "component_size")


def approx_top_cited_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 DOIs cited by the most current Crossref works.

    Counts are exact (a pre-aggregated shuffle on the cited key), so the estimates carry no
    error; the top 100 is a bounded sort.
    """
    edges = citation_edges(spark, data_dir)
    counts = edges.groupBy("cited_doi_key").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("cited_doi_key")).limit(TOP_CITED)
    return top.select("cited_doi_key", F.col("n").cast("double").alias("est_citing_works"))


# SQL statement of the top-cited result (checked against the Spark plan in tests).
APPROX_TOP_CITED_DOIS_SQL = f"""
WITH cur AS ({CURRENT_CROSSREF_SQL}),
refs AS (SELECT doi AS citing, lower(unnest(reference).doi) AS k FROM cur)
SELECT k AS cited_doi_key, CAST(count(DISTINCT citing) AS DOUBLE) AS est_citing_works
FROM refs WHERE k IS NOT NULL GROUP BY k ORDER BY est_citing_works DESC, cited_doi_key LIMIT 100
"""
