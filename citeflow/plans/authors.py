"""Author jobs: profiles by name, identifier conflicts and entity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import distinct_values
from citeflow.functions.text import fold
from citeflow.operators.grouping import join_in_order
from citeflow.operators.persons import author_entries, group_into_persons
from citeflow.operators.versions import filter_current_records
from citeflow.sources.tables import read_table


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per author name with citation and journal counts, active years and latest affiliation."""
    citations = read_table(spark, data_dir, "citations")
    entries = author_entries(
        citations,
        ["affiliationinfo"],
        journal_id="journal_id",
        year=dates.publication_year(),
    )
    has_affiliation = col("affiliation").isNotNull()
    return (
        entries.withColumn(
            "affiliation", get(array_compact("affiliationinfo.affiliation"), 0)
        )
        .groupBy("pmid", "name", "journal_id", "year")
        .agg(
            min_by("affiliation", when(has_affiliation, col("author_no"))).alias(
                "affiliation"
            )
        )
        .groupBy("name")
        .agg(
            count("*").alias("citations"),
            # Journal cardinality is low enough for a set per name. count_distinct would reshuffle every aggregate.
            size(collect_set("journal_id")).cast("long").alias("journals"),
            *dates.year_range_aggs(),
            max_by("affiliation", when(has_affiliation, struct("year", "pmid"))).alias(
                "latest_affiliation"
            ),
        )
    )


def author_identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers used with multiple last names, indicating a name change, misspelling or wrong identifier."""
    citations = read_table(spark, data_dir, "citations")
    authors = arrays_zip(
        f"{fields.AUTHORS}.identifier._value", f"{fields.AUTHORS}.lastname"
    )
    entries = citations.select(
        "record_id", inline(authors).alias("identifier", "lastname")
    )
    normalized = entries.withColumns(
        {
            "identifier": fields.normalize_author_id("identifier"),
            "lastname": fold("lastname"),
        }
    )
    # Count each citation once per identifier, even if it lists that identifier under multiple names.
    name_variants = (
        filter_current_records(normalized.dropna(), citations)
        .groupBy("record_id", "identifier")
        .agg(sort_array(collect_set("lastname")).alias("lastnames"))
        .select("identifier", posexplode("lastnames").alias("place", "lastname"))
        .groupBy("identifier", "lastname")
        .agg(count_if(col("place") == 0).alias("citations"))
    )
    identifiers = name_variants.groupBy("identifier").agg(
        count("*").alias("lastname_count"),
        join_in_order("lastname", "lastname").alias("lastnames"),
        F.sum("citations").alias("citations"),
    )
    return identifiers.filter(col("lastname_count") > 1)


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve author entries to persons by transitively matching on identifier, or on name and affiliation."""
    entries = author_entries(
        read_table(spark, data_dir, "citations"), ["identifier", "affiliationinfo"]
    )
    identifier_key = _identity_match_key(
        lit(""), fields.normalize_author_id("identifier._value")
    )
    affiliation_keys = transform(
        "affiliationinfo.affiliation",
        lambda affiliation: _identity_match_key(col("name"), fold(affiliation)),
    )
    match_keys = distinct_values(
        array_prepend(coalesce(affiliation_keys, array()), identifier_key)
    )
    return group_into_persons(entries.withColumn("traits", match_keys))


def _identity_match_key(name: Column, value: Column) -> Column:
    # Hashing keeps the key small. The length prefix makes the boundary between name and value unambiguous.
    return unhex(sha2(concat(length(name).cast("string"), lit(":"), name, value), 256))
