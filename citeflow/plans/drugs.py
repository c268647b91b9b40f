"""Join the manually curated drug list to citations by MeSH id and to clinical trials by name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    sort_array,
    split,
    transform,
    trim,
    upper,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import (
    distinct_normalized,
    distinct_values,
    contains_value,
    join_values_or_null,
)
from citeflow.functions.text import fold
from citeflow.operators.grouping import top_per_group
from citeflow.operators.joins import join_by_key, lookup_join
from citeflow.operators.mentions import find_mentions
from citeflow.operators.nested import stack_lists
from citeflow.operators.versions import current_records, filter_current_records
from citeflow.sources.tables import read_table
from citeflow.sources.trial_pages import get_latest_entries

REPORT_FLAGS = (
    "filter_b",
    "filter_d",
    "filter_pm",
    "filter_ct",
    "show_b",
    "show_d",
    "show_op",
)


def drug_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug and alias, covering its label, brand names and generic names."""
    alias_arrays = {
        "label": array("drug"),
        "brand": split("brand", ","),
        "generic": split("generic", ","),
    }
    aliases = stack_lists(
        read_table(spark, data_dir, "drugs"), alias_arrays
    ).withColumn("alias", fold("text"))
    return (
        aliases.dropna(subset="alias")
        .groupBy("drug", "alias")
        .agg(
            *(
                bool_or(col("field") == kind).alias(f"is_{kind}")
                for kind in ("brand", "generic")
            )
        )
        .withColumn("drugs_sharing", F.count("*").over(Window.partitionBy("alias")))
    )


def drug_billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug and billing ``code`` (``''`` if none), with the drug's types, forms and report flags.

    A flag is true if it is set on any of the drug's rows. ``drugs_sharing`` counts the drugs billed under the same
    code.
    """

    def concat_distinct(values: Column) -> Column:
        return join_values_or_null(
            sort_array(
                array_distinct(flatten(collect_set(distinct_normalized(values))))
            )
        )

    codes = array_remove(
        transform(split("hcpcs", ","), lambda code: upper(trim(code))), ""
    )
    per_drug = (
        read_table(spark, data_dir, "drugs")
        .groupBy("drug")
        .agg(
            array_distinct(flatten(collect_set(codes))).alias("codes"),
            concat_distinct(array("drug_type")).alias("drug_types"),
            concat_distinct(split("form", "/")).alias("forms"),
            *(bool_or(flag).alias(flag) for flag in REPORT_FLAGS),
        )
    )
    drug_codes = per_drug.withColumn("code", explode_outer("codes"))
    drugs_per_code = (
        F.count("code").over(Window.partitionBy("code")).alias("drugs_sharing")
    )
    return drug_codes.select(
        "drug", "code", drugs_per_code, "drug_types", "forms", *REPORT_FLAGS
    ).fillna({"code": ""})


def drug_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link citations to drugs whose MeSH id appears in their headings or chemicals."""
    mesh_id = col("mesh")
    flags = {
        "by_heading": contains_value(fields.HEADING_IDS, mesh_id),
        "by_chemical": contains_value(fields.CHEMICAL_IDS, mesh_id),
        "is_major": contains_value(fields.major_heading_ids(), mesh_id),
    }
    return (
        _match_drugs_by_id(spark, data_dir, **flags)
        .groupBy("record_id", "drug", "pmid", "year")
        .agg(*(bool_or(flag).alias(flag) for flag in flags))
        .select("drug", "pmid", *flags, "year")
    )


def _match_drugs_by_id(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    # Return one row per current record, drug and matching MeSH id; a drug may have several ids.
    citations = read_table(spark, data_dir, "citations")
    drug_ids = read_table(spark, data_dir, "drugs").select("drug", "mesh").distinct()
    mesh_ids = array_union(
        distinct_values(fields.HEADING_IDS), distinct_values(fields.CHEMICAL_IDS)
    )
    matches = lookup_join(
        citations.withColumn("mesh", explode(mesh_ids)), drug_ids, ["mesh"]
    )
    columns = {"year": dates.publication_year(), **columns}
    return filter_current_records(
        matches.withColumns(columns).select("record_id", "pmid", "drug", *columns),
        citations,
    )


def drug_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's yearly citation count, its share of that year's citations and a running total."""
    years = current_records(
        read_table(spark, data_dir, "citations"), year=dates.publication_year()
    )
    totals = years.groupBy("year").agg(F.count("*").alias("total"))
    counts = (
        _match_drugs_by_id(spark, data_dir)
        .distinct()
        .groupBy("drug", "year")
        .agg(F.count("*").alias("citations"))
    )
    return counts.join(totals, "year").select(
        "drug",
        "year",
        "citations",
        (col("citations") / col("total")).alias("share"),
        F.sum("citations")
        .over(Window.partitionBy("drug").orderBy("year"))
        .alias("citations_to_date"),
    )


def drug_leading_authors(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` author names for each drug by number of publications."""
    citations = _match_drugs_by_id(
        spark, data_dir, names=fields.distinct_author_names()
    ).distinct()
    authors = (
        citations.withColumn("name", explode("names"))
        .groupBy("drug", "name")
        .agg(F.count("*").alias("citations"), F.max("year").alias("last_year"))
    )
    top_authors = top_per_group(authors, ["drug"], [desc("citations"), "name"], count)
    return top_authors.select("drug", "rank", "name", "citations", "last_year")


def drug_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link trials to drugs whose aliases appear as whole words in the trial's latest list of interventions."""
    trials = get_latest_entries(
        read_table(spark, data_dir, "trial_pages"),
        "overall_status",
        "intervention_names",
    )
    aliases = drug_aliases(spark, data_dir).select("drug", col("alias").alias("term"))
    return (
        find_mentions(trials.withColumn("text", explode("intervention_names")), aliases)
        .groupBy("drug", "nct_id", "overall_status")
        .agg(F.min("term").alias("alias"))
        .select("drug", "nct_id", "alias", "overall_status")
    )


def drug_evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug with its citation, journal and trial counts and publication year range."""
    citation_stats = (
        _match_drugs_by_id(spark, data_dir, journal_id=col("journal_id"))
        .distinct()
        .groupBy("drug")
        .agg(
            F.count("*").alias("citations"),
            count_distinct("journal_id").alias("journals"),
            *dates.year_range_aggs(),
        )
    )
    is_recruiting = fold("overall_status") == "recruiting"
    trial_stats = (
        drug_trials(spark, data_dir)
        .groupBy("drug")
        .agg(
            F.count("*").alias("trials"),
            count_if(is_recruiting).alias("recruiting_trials"),
        )
    )
    drugs = read_table(spark, data_dir, "drugs").select("drug").distinct()
    summary = join_by_key(
        join_by_key(drugs, citation_stats, ["drug"]), trial_stats, ["drug"]
    )
    return summary.fillna(0, ["citations", "journals", "trials", "recruiting_trials"])
