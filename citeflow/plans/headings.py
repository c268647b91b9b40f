"""Subject heading co-occurrence and citation counts rolled up the heading hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, size

from citeflow.functions import fields
from citeflow.functions.arrays import distinct_values
from citeflow.operators.hierarchy import heading_closure
from citeflow.operators.joins import join_by_key, lookup_join
from citeflow.operators.pairs import frequent_pairs
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize_with_metric
from citeflow.sources.tables import read_table


def heading_cooccurrence(
    spark: SparkSession, data_dir: str, min_citations: int = 5
) -> DataFrame:
    """Find co-occurring heading pairs and their ``lift``, the ratio of observed to expected co-occurrence."""
    heading_lists = (
        _heading_lists(spark, data_dir)
        .filter(size("items") > 0)
        .withColumnRenamed("pmid", "list_id")
    )
    indexed_citations, total = materialize_with_metric(heading_lists, count("*"))
    lift = (
        col("lists").cast("double")
        * total
        / (col("lists_a").cast("double") * col("lists_b"))
    )
    pairs = frequent_pairs(indexed_citations, min_citations).select(
        "item_a", "item_b", "lists", lift
    )
    return pairs.toDF("heading_a", "heading_b", "citations", "lift")


def heading_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per heading, both directly and including all descendant headings."""
    closure = heading_closure(
        read_table(spark, data_dir, "heading_tree")
    ).withColumnRenamed("broader_id", "heading_ui")
    citation_headings = _heading_lists(spark, data_dir).select(
        "pmid", explode("items").alias("heading_id")
    )
    counts = (
        lookup_join(citation_headings, closure, ["heading_id"])
        .groupBy("pmid", "heading_ui")
        .agg(F.min("distance").alias("distance"))
        .groupBy("heading_ui")
        .agg(
            count_if(col("distance") == 0).alias("direct_citations"),
            count("*").alias("total_citations"),
        )
    )
    subtree_sizes = closure.groupBy("heading_ui").agg(count("*").alias("subtree_size"))
    return join_by_key(subtree_sizes, counts, ["heading_ui"]).fillna(0)


def _heading_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_records(
        read_table(spark, data_dir, "citations"),
        items=distinct_values(fields.HEADING_IDS),
    )
