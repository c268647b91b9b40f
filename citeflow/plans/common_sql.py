"""DuckDB SQL fragments shared by the reference queries."""

AUTHORS = "article.authorlist.author"
HEADINGS = "meshheadinglist.meshheading"
ARTICLE_DATE = "article.articledate"
ISSUE_DATE = "article.journal.journalissue.pubdate"


def normalize_text(text: str) -> str:
    """Build SQL that trims spaces and lowercases the text, returning null if the result is empty."""
    return f"nullif(lower(trim({text}, ' ')), '')"


def pluck(elements: str, path: str) -> str:
    """Build SQL that extracts the field at ``path`` from each list element."""
    return f"list_transform({elements}, lambda e: e.{path})"


def drop_nulls(values: str) -> str:
    """Build SQL that removes nulls from a list."""
    return f"list_filter({values}, lambda v: v IS NOT NULL)"


def count_non_null(values: str) -> str:
    """Build SQL that counts non-null elements, returning 0 for a null list."""
    return f"coalesce(len({drop_nulls(values)}), 0)"


def join_values(values: str) -> str:
    """Build SQL that joins non-null values with ``|``, returning null for a null list and ``''`` if none remain."""
    return f"CASE WHEN {values} IS NOT NULL THEN coalesce(array_to_string({drop_nulls(values)}, '|'), '') END"


def unnest_with_position(values: str, element_alias: str, position_alias: str) -> str:
    """Build SELECT expressions that unnest a list into one row per element, with its 1-based position."""
    return f"unnest({values}) AS {element_alias}, generate_subscripts({values}, 1)::INT AS {position_alias}"


def strict_date(text: str) -> str:
    """Build SQL that parses a valid date in exactly yyyy-MM-dd format, returning null otherwise."""
    is_iso = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS DATE) END"


def contains_word(text: str, term: str) -> str:
    """Build SQL that checks whether the text contains the term as a whole word."""
    has_whole_word = f"regexp_matches(lower({text}), '(^|[^a-z0-9])' || regexp_escape({term}) || '($|[^a-z0-9])')"
    return f"CASE WHEN contains(lower({text}), {term}) THEN {has_whole_word} ELSE false END"


def _month_from_name(text: str) -> str:
    return f"list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '), {text})"


def _month_from_season(text: str) -> str:
    return f"(MAP {{'Spring': 3, 'Summer': 6, 'Autumn': 9, 'Fall': 9, 'Winter': 12}})[{text}]"


def _month_from_number(value: str) -> str:
    return f"CASE WHEN regexp_full_match({value}::VARCHAR, '0?[1-9]|1[0-2]') THEN try_cast({value} AS INT) END"


def _date_text(year: str, day: str, *month_candidates: str) -> str:
    month = f"lpad(coalesce({', '.join([*month_candidates, '1'])})::VARCHAR, 2, '0')"
    return f"{year}::VARCHAR || '-' || {month} || '-' || coalesce(lpad({day}::VARCHAR, 2, '0'), '01')"


ABSTRACT_TEXTS = pluck("article.abstract.abstracttext", "_value")
HEADING_IDS = pluck(HEADINGS, "descriptorname._ui")
HEADING_NAMES = pluck(HEADINGS, "descriptorname._value")
CHEMICAL_IDS = pluck("chemicallist.chemical", "nameofsubstance._ui")
CHEMICAL_NAMES = pluck("chemicallist.chemical", "nameofsubstance._value")
KEYWORDS = pluck(f"flatten({pluck('keywordlist', 'keyword')})", "_value")

_MEDLINE_DATE_YEAR = rf"regexp_extract({ISSUE_DATE}.medlinedate, '\d{{4}}')"
_MEDLINE_DATE_WORD = rf"regexp_extract({ISSUE_DATE}.medlinedate, '.... (\w+)', 1)"
_MEDLINE_DATE_DAY = (
    rf"nullif(regexp_extract({ISSUE_DATE}.medlinedate, '.... ... (\d\d)', 1), '')"
)
_ARTICLE_DATE_PARTS = (f"{ARTICLE_DATE}.year", f"{ARTICLE_DATE}.day")
_ISSUE_DATE_PARTS = (
    f"{ISSUE_DATE}.year",
    f"{ISSUE_DATE}.day",
    _month_from_name(f"{ISSUE_DATE}.month"),
)
_MEDLINE_DATE_PARTS = (
    f"nullif({_MEDLINE_DATE_YEAR}, '')",
    _MEDLINE_DATE_DAY,
    _month_from_name(_MEDLINE_DATE_WORD),
    _month_from_season(_MEDLINE_DATE_WORD),
)
_SEASON_MONTH = _month_from_season(f"{ISSUE_DATE}.season")

# All records with their derived date and year columns.
RECORDS = f"""(
    SELECT *,
        coalesce(article_date, pub_date, medline_date) AS publish_date,
        coalesce(true_article_date, true_pub_date, medline_date) AS true_date,
        {strict_date("true_date")} AS calendar_date
    FROM (
        SELECT *,
            coalesce({ARTICLE_DATE}.year, {ISSUE_DATE}.year, nullif({_MEDLINE_DATE_YEAR}, '')::BIGINT) AS year,
            coalesce({ARTICLE_DATE}.year::VARCHAR, {ISSUE_DATE}.year::VARCHAR, {_MEDLINE_DATE_YEAR}) AS year_text,
            {_date_text(*_ARTICLE_DATE_PARTS)} AS article_date,
            {_date_text(*_ARTICLE_DATE_PARTS, _month_from_number(f"{ARTICLE_DATE}.month"))} AS true_article_date,
            {_date_text(*_ISSUE_DATE_PARTS, _SEASON_MONTH)} AS pub_date,
            {_date_text(*_ISSUE_DATE_PARTS, _month_from_number(f"{ISSUE_DATE}.month"), _SEASON_MONTH)} AS true_pub_date,
            {_date_text(*_MEDLINE_DATE_PARTS)} AS medline_date
        FROM citations))"""

CURRENT_RECORDS = f"""(
    SELECT * FROM {RECORDS}
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY version DESC NULLS LAST, record_id DESC) = 1)"""

# One row per named author of a current record.
AUTHOR_ENTRIES = f"""(
    SELECT *, {normalize_text("author.lastname")} || ', ' || coalesce({normalize_text("author.forename")}, '') AS name
    FROM (SELECT pmid, journal_id, year, {unnest_with_position(AUTHORS, "author", "author_no")} FROM {CURRENT_RECORDS})
    WHERE name IS NOT NULL)"""

AUTHORSHIPS = f"(SELECT DISTINCT pmid, year, name FROM {AUTHOR_ENTRIES})"

ASSIGNED_HEADINGS = f"""(
    SELECT DISTINCT * FROM (SELECT pmid, unnest({HEADING_IDS}) AS heading FROM {CURRENT_RECORDS}) WHERE heading IS NOT NULL)"""

TRIAL_ENTRIES = f"""(
    SELECT page_id, crawl_id, fetched_at, entry_no,
        entry ->> 'nct_id' AS nct_id, entry ->> 'brief_title' AS brief_title,
        entry ->> 'brief_summary' AS brief_summary, entry ->> 'start_date' AS start_date,
        entry ->> 'completion_date' AS completion_date, entry ->> 'overall_status' AS overall_status,
        list_transform((entry -> 'interventions')::JSON[], lambda i: i ->> 'intervention_name') AS intervention_names
    FROM (
        SELECT *, {unnest_with_position("json_extract(try_cast(body AS JSON), '$.trials[*]')", "entry", "entry_no")}
        FROM trial_pages)
    WHERE json_type(entry) = 'OBJECT')"""

TRIALS = f"""(
    SELECT * FROM {TRIAL_ENTRIES} WHERE nct_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY fetched_at DESC, page_id DESC, entry_no DESC) = 1)"""
