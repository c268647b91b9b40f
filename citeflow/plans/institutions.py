"""Resolve free-text affiliations to institutions, so that publications can be counted per institution.

Each distinct affiliation is parsed once. A *site* is an institution name (normalised for case, accents, word order and
abbreviations) plus a city and country. Sites are merged if their names differ by one typo at the same location, or if
one omits its location and the name has only one known location. Differences in digits are never treated as typos.

Affiliations come from the citation authors and, if the warehouse has one, the ``publisher_affiliations`` table.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    initcap,
    isnull,
    length,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from citeflow import filesystem
from citeflow.functions import affiliations, dates, fields
from citeflow.functions.arrays import distinct_values, evaluate_once
from citeflow.operators.components import connected_components
from citeflow.operators.joins import lookup_join, salted_join
from citeflow.operators.partitioning import repartition_for_compute
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize
from citeflow.sources.tables import create_inline_table, read_table, table_path

# Alternatives to the ISO 3166 country names.
COUNTRY_ALIASES = {
    "China": ("PR China", "People's Republic of China"),
    "Czechia": ("Czech Republic",),
    "Germany": ("Deutschland",),
    "Russia": ("Russian Federation",),
    "South Korea": ("Korea", "Republic of Korea"),
    "United Kingdom": (
        "UK",
        "Great Britain",
        "England",
        "Northern Ireland",
        "Scotland",
        "Wales",
    ),
    "United States": ("US", "USA", "United States of America"),
}
_AMBIGUOUS_COUNTRY_NAMES = {"Georgia"}

_SITE_COLUMNS = ("institution", "city", "country")
# In shorter names, such as acronyms, a one-letter difference indicates a different name rather than a typo.
_MIN_LENGTH_FOR_TYPOS = {"institution": 12, "city": 5}
# A city is treated as a typo if a near-identical spelling occurs at least this many times as often for the same
# institution.
_TYPO_RATIO = 4
_SHORT_COUNTRY_NAME_LENGTH = 3


def resolve_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per affiliation string and institution it names, with the string's ``citations`` count.

    ``institution``, ``city`` and ``country`` hold the institution's most frequent spelling. An affiliation that names
    no institution yields one row with nulls.
    """
    return _resolve_affiliations(
        _load_affiliations(spark, data_dir), _load_country_lookup(spark, data_dir)
    )


def institution_output_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per institution and year. A citation with several authors from one institution counts once."""
    mentions = materialize(_load_affiliations(spark, data_dir))
    institutions = _resolve_affiliations(
        mentions, _load_country_lookup(spark, data_dir)
    ).drop("citations")
    return (
        salted_join(
            mentions.dropna(subset="year"),
            institutions.dropna(subset="institution_id"),
            ["affiliation"],
        )
        .groupBy("institution_id", *_SITE_COLUMNS, "year")
        .agg(count_distinct("pmid").alias("citations"))
    )


def _load_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = distinct_values(fields.affiliations())
    citations = current_records(
        read_table(spark, data_dir, "citations"),
        year=dates.publication_year(),
        texts=texts,
    )
    mentions = citations.select("pmid", "year", explode("texts").alias("affiliation"))
    if not filesystem.exists(spark, table_path(data_dir, "publisher_affiliations")):
        return mentions
    publisher_mentions = (
        read_table(spark, data_dir, "publisher_affiliations")
        .select("pmid", "affiliation")
        .dropna()
    )
    return mentions.unionByName(
        salted_join(publisher_mentions, citations.select("pmid", "year"), ["pmid"])
    ).distinct()


def _load_country_lookup(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map the ``name_key`` of each country spelling to the canonical country name.

    Covers the ISO 3166 countries and the journal countries found in the archive. Journal countries can also be looked
    up by a short prefix if it is unambiguous.
    """
    locale = spark._jvm.java.util.Locale
    iso_names = {
        locale("", code).getDisplayCountry(locale.ENGLISH)
        for code in locale.getISOCountries()
    }
    spellings = [
        (spelling, name)
        for name in iso_names
        for spelling in (name, *COUNTRY_ALIASES.get(name, ()))
    ]
    iso_lookup = create_inline_table(
        spark, spellings, "key string, name string"
    ).withColumn("key", affiliations.name_key("key"))
    names = read_table(spark, data_dir, "citations").select(
        initcap(trim(fields.JOURNAL_COUNTRY)).alias("name")
    )
    names_by_key = (
        names.distinct()
        .groupBy(affiliations.name_key("name").alias("key"))
        .agg(F.min("name"))
    )
    journal_countries = dict(names_by_key.filter(col("key") != "").collect())
    prefixes = {
        name: name[:_SHORT_COUNTRY_NAME_LENGTH].lower()
        for name in journal_countries.values()
    }
    prefix_counts = Counter(prefixes.values())
    prefix_lookup = {
        prefix: name for name, prefix in prefixes.items() if prefix_counts[prefix] == 1
    }
    countries = prefix_lookup | journal_countries | dict(iso_lookup.collect())
    return {
        key: name
        for key, name in countries.items()
        if name not in _AMBIGUOUS_COUNTRY_NAMES
    }


def _resolve_affiliations(mentions: DataFrame, countries: dict[str, str]) -> DataFrame:
    affiliation_counts = repartition_for_compute(
        mentions.groupBy("affiliation").agg(count("*").alias("citations")),
        "affiliation",
    )
    site_key = struct(
        *(affiliations.name_key(name).alias(name) for name in _SITE_COLUMNS)
    )
    has_institution = affiliations.names_an_institution(col("levels"), col("city"))
    addresses = materialize(
        affiliation_counts.withColumn(
            "parts", explode_outer(affiliations.addresses("affiliation"))
        )
        .withColumn(
            "levels", evaluate_once(transform("parts", affiliations.organisation_level))
        )
        .withColumns(affiliations.institution_and_places(col("parts"), col("levels")))
        .withColumns(affiliations.city_and_country(col("places"), countries))
        .withColumn("institution", when(has_institution, col("institution")))
        .withColumn("site", site_key)
        .drop("parts", "levels", "places")
    )
    spellings = (
        addresses.dropna(subset="institution")
        .groupBy("site", *_SITE_COLUMNS)
        .agg(F.sum("citations").alias("uses"))
    )
    sites = materialize(
        _merge_sites(
            materialize(spellings.groupBy("site").agg(F.sum("uses").alias("uses")))
        )
    )
    # Prefer spellings that include a location, then the most frequent, then the longest (least abbreviated) name.
    sort_key = struct(
        isnull("country"),
        isnull("city"),
        -col("uses"),
        -length("institution"),
        *_SITE_COLUMNS,
    )
    canonical_names = (
        spellings.join(sites, "site")
        .groupBy("institution_id")
        .agg(F.min(sort_key).alias("best"))
    )
    site_lookup = sites.join(
        canonical_names.select(
            "institution_id", *(f"best.{name}" for name in _SITE_COLUMNS)
        ),
        "institution_id",
    )
    resolved = salted_join(
        addresses.select("affiliation", "citations", "site"),
        site_lookup,
        ["site"],
        "left",
    )
    return resolved.select(
        "affiliation", "institution_id", *_SITE_COLUMNS, "citations"
    ).distinct()


def _merge_sites(sites: DataFrame) -> DataFrame:
    cleaned = _correct_city_typos(sites.select("site", "site.*", "uses"))
    cleaned = _fill_if_unambiguous(cleaned, "city", among=["institution", "country"])
    cleaned = _fill_if_unambiguous(cleaned, "city", among=["institution"])
    cleaned = _fill_if_unambiguous(cleaned, "country", among=["institution", "city"])
    cleaned = _fill_if_unambiguous(cleaned, "country", among=["city"])
    nodes = transform(
        _deletion_variants("institution"),
        lambda name: xxhash64(name, "city", lit(","), "country"),
    )
    site_nodes = materialize(cleaned.select("site", nodes.alias("nodes")))
    merged = site_nodes.withColumn("node", col("nodes")[0]).join(
        connected_components(site_nodes), "node"
    )
    return merged.select("site", col("component").alias("institution_id"))


def _deletion_variants(column: str) -> Column:
    """Return the name, then each variant with one non-digit character deleted. Names one typo apart share a variant."""
    name = col(column)
    positions = sequence(
        lit(0),
        when(length(name) >= _MIN_LENGTH_FOR_TYPOS[column], length(name)).otherwise(0),
    )
    non_digit_positions = F.filter(
        positions, lambda pos: (pos > 0) & ~substring(name, pos, 1).rlike(r"\d")
    )
    return array_prepend(
        transform(non_digit_positions, lambda pos: overlay(name, lit(""), pos, 1)), name
    )


def _correct_city_typos(sites: DataFrame) -> DataFrame:
    city_counts = (
        sites.dropna(subset="city")
        .groupBy("institution", "city")
        .agg(F.sum("uses").alias("uses"))
    )
    variants = city_counts.withColumn("variant", explode(_deletion_variants("city")))
    most_frequent = variants.groupBy("institution", "variant").agg(
        F.max(struct("uses", "city")).alias("usual")
    )
    typos = variants.join(most_frequent, ["institution", "variant"]).filter(
        col("usual.uses") >= _TYPO_RATIO * col("uses")
    )
    corrections = typos.groupBy("institution", "city").agg(
        F.max("usual")["city"].alias("meant")
    )
    corrected = sites.join(corrections, ["institution", "city"], "left").withColumn(
        "city", coalesce("meant", "city")
    )
    return materialize(corrected.drop("meant"))


def _fill_if_unambiguous(sites: DataFrame, column: str, among: list[str]) -> DataFrame:
    """Fill nulls in ``column`` where the sites grouped by ``among`` have exactly one distinct non-null value."""
    ranges = sites.groupBy(*among).agg(
        F.min(column).alias("only"), F.max(column).alias("greatest")
    )
    fill_values = ranges.filter(col("only") == col("greatest")).drop("greatest")
    return materialize(
        lookup_join(sites, fill_values, among, "left")
        .withColumn(column, coalesce(column, "only"))
        .drop("only")
    )
