"""Flatten nested citations into the normalised table: one row of string columns per record and author."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import join_values
from citeflow.functions.text import concat_non_null
from citeflow.operators.nested import unnest_values

NAME_PARTS = ("lastname", "forename", "suffix", "initials")
AUTHOR_ROW_COLUMNS = (
    "year",
    "pmid",
    "journal_issn",
    "article_title",
    "journal_title",
    "journal_publish_date",
    "journal_country",
    "mesh_headings",
    "keywords",
    "affiliation",
    "author_identifier",
    *NAME_PARTS,
)
AUTHOR_ROW_SCHEMA = ", ".join(f"{name} string" for name in AUTHOR_ROW_COLUMNS)

# XML paths needed to derive the 15 columns; readers can prune all other fields.
AUTHOR_ROW_PATHS = (
    "PMID",
    "Article.ArticleTitle",
    "Article.ArticleDate",
    "Article.Journal.Title",
    "Article.Journal.ISSN",
    "Article.Journal.JournalIssue.PubDate",
    "Article.AuthorList.Author.LastName",
    "Article.AuthorList.Author.ForeName",
    "Article.AuthorList.Author.Initials",
    "Article.AuthorList.Author.Suffix",
    "Article.AuthorList.Author.Identifier",
    "Article.AuthorList.Author.AffiliationInfo",
    "MedlineJournalInfo.Country",
    "MeshHeadingList.MeshHeading.DescriptorName._UI",
    "KeywordList.Keyword._VALUE",
)


def author_rows(
    citations: DataFrame,
    keep: Sequence[str] = (),
    extended: bool = False,
    numeric_months: bool = False,
) -> DataFrame:
    """Flatten citations to the 15-column table without a shuffle. Records without authors are dropped.

    :param keep: columns of ``citations`` to prepend, such as ``record_id``; ``author_no`` is the author's
        position in the list.
    :param extended: add ``collective_name``, ``grant_ids``, ``chemicals`` and ``abstract``.
    :param numeric_months: parse numeric months when deriving ``journal_publish_date``.
    """
    record_columns = _record_columns(numeric_months)
    author_columns = _author_columns(col("author"))
    output_columns = [*keep, *AUTHOR_ROW_COLUMNS]
    if extended:
        array_paths = {
            "grant_ids": f"{fields.GRANTS}.grantid",
            "chemicals": fields.CHEMICAL_IDS,
            "abstract": fields.ABSTRACT_TEXTS,
        }
        author_columns["collective_name"] = col("author.collectivename")
        record_columns |= {
            name: join_values(path) for name, path in array_paths.items()
        }
        output_columns += ["collective_name", *array_paths]
    exploded = unnest_values(
        citations.withColumns(record_columns), fields.AUTHORS, "author", "author_no"
    )
    return exploded.withColumns(author_columns).select(*output_columns)


def author_row_lists(
    citations: DataFrame, start_year: str | int, keep: Sequence[str]
) -> DataFrame:
    """Return the author rows from ``start_year`` onwards, nested in one row per record with the ``keep`` columns.

    The ``citation`` struct holds the record-level columns, and the ``authors`` array holds the author-level columns and
    ``author_no``. Years are compared as strings, so a record without a year has no author rows. Use
    ``explode_author_rows`` to flatten the result.
    """

    def build_author_struct(author: Column, index: Column) -> Column:
        columns = _author_columns(author) | {"author_no": index + 1}
        return when(
            author.isNotNull(),
            struct(*(value.alias(name) for name, value in columns.items())),
        )

    record_columns = _record_columns(numeric_months=False)
    authors = when(
        record_columns["year"] >= str(start_year),
        array_compact(transform(fields.AUTHORS, build_author_struct)),
    )
    citation = struct(*(value.alias(name) for name, value in record_columns.items()))
    return citations.select(*keep, citation.alias("citation"), authors.alias("authors"))


def explode_author_rows(
    nested_df: DataFrame, keep: Sequence[str] = (), keep_empty: Column | None = None
) -> DataFrame:
    """Explode to the 15 columns plus ``keep``, dropping records without authors unless they match ``keep_empty``."""
    exploded = nested_df.select("*", inline_outer("authors"))
    has_author = col("author_no").isNotNull()
    citation_fields = nested_df.schema["citation"].dataType.names
    columns = (
        f"citation.{name}" if name in citation_fields else name
        for name in AUTHOR_ROW_COLUMNS
    )
    return exploded.filter(
        has_author if keep_empty is None else has_author | keep_empty
    ).select(*columns, *keep)


def _record_columns(numeric_months: bool) -> dict[str, Column]:
    issn = col(fields.JOURNAL_ISSN)
    return {
        "year": dates.publication_year_text(),
        "pmid": concat(
            col("pmid").cast("string"), lit("_"), col("version").cast("string")
        ),
        "journal_issn": concat(issn["_issntype"], lit("_"), issn["_value"]),
        "article_title": col(fields.TITLE),
        "journal_title": col(fields.JOURNAL_TITLE),
        "journal_publish_date": dates.publish_date(numeric_months),
        "journal_country": col(fields.JOURNAL_COUNTRY),
        "mesh_headings": join_values(fields.HEADING_IDS),
        "keywords": join_values(fields.keywords()),
    }


def _author_columns(author: Column) -> dict[str, Column]:
    return {
        "affiliation": join_values(author["affiliationinfo"]["affiliation"]),
        "author_identifier": concat_non_null(
            "_", author["identifier"]["_source"], author["identifier"]["_value"]
        ),
        **{part: author[part] for part in NAME_PARTS},
    }


def filter_with_topic(citations: DataFrame) -> DataFrame:
    """Keep citations with a non-null keyword list or MeSH heading list, even if it is empty."""
    return citations.filter(
        col("keywordlist").isNotNull() | col("meshheadinglist").isNotNull()
    )
