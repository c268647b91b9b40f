"""DuckDB SQL equivalents of the ``search`` plans that query the archive."""

from citeflow.plans import common_sql as sql
from citeflow.plans.records_sql import NUMBERED_AUTHOR_ROWS


def _parse_date_bound(expr: str, month_day: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}') THEN try_cast({expr} || '{month_day}' AS DATE)
        WHEN regexp_full_match({expr}, '\d{{4}}/\d\d/\d\d') THEN {sql.strict_date(f"replace({expr}, '/', '-')")} END"""


def _normalized_labels(array_expr: str) -> str:
    return f"""(
        SELECT DISTINCT pmid, calendar_date, article_title, {sql.normalize_text("text")} AS term
        FROM (
            SELECT pmid, calendar_date, article.articletitle AS article_title, unnest({array_expr}) AS text
            FROM {sql.CURRENT_RECORDS}))"""


_TERMS = f"(SELECT DISTINCT list_name, {sql.normalize_text('term')} AS term FROM search_terms WHERE trim(term, ' ') <> '')"

_SEARCHES = f"""(
    SELECT search_id, list_distinct(list_transform(terms, lambda t: {sql.normalize_text("t")})) AS wanted,
        {_parse_date_bound("start_date", "-01-01")} AS first_day, {_parse_date_bound("end_date", "-12-31")} AS last_day,
        CASE WHEN coalesce(len(wanted), 0) = 0 THEN 'no_terms'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_dates' ELSE 'ok' END AS status
    FROM saved_searches)"""

_HITS = f"""(
    SELECT search_id, pmid, calendar_date, article_title, len(wanted) AS term_count, count(*)::INT AS matched_terms
    FROM (SELECT *, unnest(wanted) AS term FROM {_SEARCHES}) JOIN {_normalized_labels(sql.HEADING_NAMES)} USING (term)
    WHERE calendar_date BETWEEN first_day AND last_day
    GROUP BY ALL)"""

SAVED_SEARCH_HITS = f"SELECT search_id, pmid, matched_terms, calendar_date FROM {_HITS}"

SEARCH_DATASETS = f"""
    SELECT search_id, author_rows.*
    FROM {_HITS} JOIN (SELECT pmid, record_id FROM {sql.CURRENT_RECORDS}) USING (pmid)
    JOIN ({NUMBERED_AUTHOR_ROWS}) AS author_rows USING (record_id)"""

HIT_COUNTS = f"""
    SELECT search_id, status, CASE WHEN status = 'ok' THEN count(pmid) END AS hits
    FROM {_SEARCHES} LEFT JOIN {_HITS} USING (search_id) GROUP BY search_id, status"""

HITS_WITH_ALL_TERMS = f"SELECT search_id, pmid, article_title FROM {_HITS} WHERE matched_terms = term_count"

FIRST_PAGES = f"""
    SELECT search_id, (row_number() OVER best_first)::INT AS rank, pmid, matched_terms, calendar_date, article_title
    FROM {_HITS}
    WINDOW best_first AS (PARTITION BY search_id ORDER BY matched_terms DESC, calendar_date DESC, pmid DESC)
    QUALIFY rank <= 20"""

RECENT_DISEASE_CITATIONS = f"""
    SELECT DISTINCT pmid, calendar_date, (DATE '2018-04-30' - calendar_date)::INT AS days_ago, article_title
    FROM {_normalized_labels(sql.HEADING_NAMES)} JOIN {_TERMS} USING (term)
    WHERE list_name = 'disease' AND days_ago BETWEEN 0 AND 1095"""

DRUG_MENTIONS = f"""
    WITH recent AS (SELECT * FROM {sql.CURRENT_RECORDS} WHERE year BETWEEN 2016 AND 2018),
    texts AS (
        SELECT pmid, 'title' AS field, article.articletitle AS text FROM recent
        UNION ALL SELECT pmid, 'abstract', unnest({sql.ABSTRACT_TEXTS}) FROM recent
        UNION ALL SELECT pmid, 'headings', unnest({sql.HEADING_NAMES}) FROM recent
        UNION ALL SELECT pmid, 'keywords', unnest({sql.KEYWORDS}) FROM recent)
    SELECT term, pmid, bool_or(field = 'title') AS in_title, bool_or(field = 'abstract') AS in_abstract,
        bool_or(field = 'headings') AS in_headings, bool_or(field = 'keywords') AS in_keywords
    FROM texts JOIN {_TERMS} ON {sql.contains_word("text", "term")}
    WHERE list_name = 'drug'
    GROUP BY term, pmid"""

HITS_WITH_NARROWER_HEADINGS = f"""
    WITH RECURSIVE chains(list_name, heading, path) AS (
        SELECT DISTINCT list_name, heading_ui, [heading_ui]
        FROM {_TERMS} JOIN heading_tree ON term = {sql.normalize_text("heading_name")}
        UNION
        SELECT list_name, heading_ui, list_append(path, heading_ui)
        FROM chains JOIN heading_tree ON parent_ui = heading WHERE NOT list_contains(path, heading_ui))
    SELECT list_name, pmid, min(len(path) - 1)::INT AS distance
    FROM chains JOIN {sql.ASSIGNED_HEADINGS} USING (heading) GROUP BY list_name, pmid"""

TERM_COVERAGE = f"""
    SELECT list_name, term, count(*) FILTER (kind = 'heading') AS by_heading,
        count(*) FILTER (kind = 'chemical') AS by_chemical, count(*) FILTER (kind = 'keyword') AS by_keyword,
        count(DISTINCT pmid) AS by_any
    FROM {_TERMS} LEFT JOIN (
        SELECT *, 'heading' AS kind FROM {_normalized_labels(sql.HEADING_NAMES)}
        UNION ALL SELECT *, 'chemical' FROM {_normalized_labels(sql.CHEMICAL_NAMES)}
        UNION ALL SELECT *, 'keyword' FROM {_normalized_labels(sql.KEYWORDS)}) USING (term)
    GROUP BY list_name, term"""

FETCHED_CITATIONS = f"""
    SELECT DISTINCT request_id, pmid, record_id IS NOT NULL AS found, record_id, version,
        article.articletitle AS article_title, article.journal.title AS journal_title
    FROM id_requests LEFT JOIN {sql.CURRENT_RECORDS} USING (pmid) WHERE pmid IS NOT NULL"""
