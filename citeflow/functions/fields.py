"""Field paths in the nested citation schema, and derived columns shared across jobs.

The expressions reference leaf fields (``author.lastname``) rather than whole structs, so that Parquet scans can
prune unused nested columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    replace,
    substring_index,
    when,
    zip_with,
)

from citeflow.functions.arrays import distinct_values, flatten_arrays
from citeflow.functions.text import ColumnOrName, fold

TITLE = "article.articletitle"
ABSTRACT_TEXTS = "article.abstract.abstracttext._value"
ARTICLE_DATE = "article.articledate"
ISSUE_DATE = "article.journal.journalissue.pubdate"
DATE_PATHS = (ARTICLE_DATE, ISSUE_DATE)
JOURNAL_TITLE = "article.journal.title"
JOURNAL_ABBREVIATION = "article.journal.isoabbreviation"
JOURNAL_ISSN = "article.journal.issn"
JOURNAL_COUNTRY = "medlinejournalinfo.country"
AUTHORS = "article.authorlist.author"
INVESTIGATORS = "investigatorlist.investigator"
GRANTS = "article.grantlist.grant"
HEADINGS = "meshheadinglist.meshheading"
HEADING_IDS = f"{HEADINGS}.descriptorname._ui"
HEADING_NAMES = f"{HEADINGS}.descriptorname._value"
CHEMICAL_IDS = "chemicallist.chemical.nameofsubstance._ui"
CHEMICAL_NAMES = "chemicallist.chemical.nameofsubstance._value"
COMMENTS_CORRECTIONS = "commentscorrectionslist.commentscorrections"


def article_title() -> Column:
    """Return the title aliased as ``article_title``, its column name in flat tables."""
    return col(TITLE).alias("article_title")


def keywords() -> Column:
    """Return the keywords from all groups in order, or null if the record has no keyword list."""
    return flatten_arrays("keywordlist.keyword")["_value"]


def searchable_texts() -> dict[str, Column]:
    """Return the string arrays used for full-text search, keyed by field name."""
    return {
        "title": array(TITLE),
        "abstract": col(ABSTRACT_TEXTS),
        "headings": col(HEADING_NAMES),
        "keywords": keywords(),
    }


def accession_numbers() -> Column:
    """Return the accession numbers from all data banks, some of which are trial IDs."""
    return flatten_arrays(
        "article.databanklist.databank.accessionnumberlist.accessionnumber"
    )


def major_heading_ids() -> Column:
    """Return the distinct IDs of headings flagged as a major topic."""
    flags = f"{HEADINGS}.descriptorname._majortopicyn"
    return distinct_values(
        zip_with(
            HEADING_IDS, flags, lambda heading_id, flag: when(flag == "Y", heading_id)
        )
    )


def cited_ids() -> Column:
    """Return the distinct PMIDs the record cites, excluding its own. They may not exist in the corpus."""
    return distinct_values(
        zip_with(
            f"{COMMENTS_CORRECTIONS}._reftype",
            f"{COMMENTS_CORRECTIONS}.pmid._value",
            lambda ref_type, ref_pmid: when(
                (ref_type == "Cites") & (ref_pmid != col("pmid")), ref_pmid
            ),
        )
    )


def person_name(lastname: ColumnOrName, forename: ColumnOrName) -> Column:
    """Return the normalised name as ``lastname, forename``, or null if the last name is missing."""
    return concat(fold(lastname), lit(", "), coalesce(fold(forename), lit("")))


def author_names() -> Column:
    """Return the normalised author names in order, with null for authors who have no last name."""
    return zip_with(f"{AUTHORS}.lastname", f"{AUTHORS}.forename", person_name)


def distinct_author_names() -> Column:
    """Return the record's distinct author names."""
    return distinct_values(author_names())


def affiliations() -> Column:
    """Return the affiliations of all the record's authors, in order."""
    return flatten_arrays(f"{AUTHORS}.affiliationinfo")["affiliation"]


def normalize_author_id(identifier: ColumnOrName) -> Column:
    """Normalise an author identifier so that its hyphenated, unhyphenated and URL forms match."""
    return fold(replace(substring_index(identifier, "/", -1), lit("-")))
