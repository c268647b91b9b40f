"""Graph analytics on the corpus's co-authorship and citation networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, least

from citeflow.functions import dates, fields
from citeflow.operators.components import connected_components
from citeflow.operators.joins import join_by_key, salted_join
from citeflow.operators.pagerank import pagerank
from citeflow.operators.pairs import repeated_pairs
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize
from citeflow.sources.tables import read_table


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of author names that have published together more than once."""
    author_lists = current_records(
        read_table(spark, data_dir, "citations"),
        items=fields.distinct_author_names(),
        value=dates.publication_year(),
    )
    pairs = repeated_pairs(author_lists.withColumnRenamed("pmid", "list_id"))
    return pairs.toDF("name_a", "name_b", "citations", "first_year", "last_year")


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph, each labelled with its minimum author name."""
    author_lists = current_records(
        read_table(spark, data_dir, "citations"), nodes=fields.distinct_author_names()
    )
    members = materialize(
        connected_components(author_lists).withColumnRenamed("node", "name")
    )
    component_sizes = members.groupBy("component").agg(
        count("*").alias("component_size")
    )
    return salted_join(members, component_sizes, ["component"]).select(
        "name", "component", "component_size"
    )


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author name's h-index: the largest h such that h of its papers are cited at least h times."""
    citations = read_table(spark, data_dir, "citations")
    author_lists = current_records(citations, names=fields.distinct_author_names())
    references = current_records(citations, targets=fields.cited_ids())
    author_papers = _with_cited_by(author_lists, references).select(
        explode("names").alias("name"), "cited_by"
    )
    # Pre-aggregate to keep window partitions small: even a name with many papers has few distinct citation counts.
    citation_histogram = author_papers.groupBy("name", "cited_by").agg(
        count("*").alias("papers")
    )
    cumulative_papers = F.sum("papers").over(
        Window.partitionBy("name").orderBy(desc("cited_by"))
    )
    return (
        citation_histogram.withColumn("h", least("cited_by", cumulative_papers))
        .groupBy("name")
        .agg(
            F.sum("papers").alias("papers"),
            F.sum(col("papers") * col("cited_by")).alias("times_cited"),
            F.max("h").alias("h_index"),
        )
    )


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the citation graph, accurate to within 0.1% and scaled to a mean of 1."""
    references = materialize(
        current_records(
            read_table(spark, data_dir, "citations"), targets=fields.cited_ids()
        )
    )
    edges = references.select(
        col("pmid").alias("node"), explode("targets").alias("pmid")
    )
    valid_edges = salted_join(edges, references.select("pmid"), ["pmid"], "left_semi")
    adjacency_lists = valid_edges.groupBy("node").agg(
        collect_list("pmid").alias("targets")
    )
    graph = materialize(
        join_by_key(
            references.select(col("pmid").alias("node")), adjacency_lists, ["node"]
        )
    )
    return _with_cited_by(
        pagerank(graph).withColumnRenamed("node", "pmid"), graph
    ).select("pmid", "cited_by", "score")


def _with_cited_by(citations: DataFrame, references: DataFrame) -> DataFrame:
    in_degrees = (
        references.select(explode("targets").alias("pmid"))
        .groupBy("pmid")
        .agg(count("*").alias("cited_by"))
    )
    return join_by_key(citations, in_degrees, ["pmid"]).fillna({"cited_by": 0})
