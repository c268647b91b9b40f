"""DuckDB SQL equivalents of the ``trends`` plans that produce exact results."""

from citeflow.plans import common_sql as sql

JOURNAL_YEAR_SUMMARY = f"""
    SELECT journal_id, year, first(title ORDER BY title IS NULL, title_uses DESC, title) AS journal_title,
        count(*) AS citations, sum(authors)::BIGINT AS author_entries, avg(authors) AS mean_authors,
        count(*) FILTER (headings > 0) AS indexed
    FROM (
        SELECT journal_id, year, article.journal.title, {sql.count_non_null(sql.AUTHORS)} AS authors,
            {sql.count_non_null(sql.HEADING_IDS)} AS headings,
            count(*) OVER (PARTITION BY journal_id, year, article.journal.title) AS title_uses
        FROM {sql.CURRENT_RECORDS})
    WHERE journal_id IS NOT NULL AND year IS NOT NULL
    GROUP BY journal_id, year"""

COUNTRY_YEAR_SHARE = f"""
    SELECT *, citations / sum(citations) OVER (PARTITION BY year) AS share,
        rank() OVER (PARTITION BY year ORDER BY citations DESC)::INT AS rank
    FROM (
        SELECT year, coalesce({sql.normalize_text("medlinejournalinfo.country")}, 'unknown') AS country, count(*) AS citations
        FROM {sql.CURRENT_RECORDS} WHERE year IS NOT NULL GROUP BY ALL)"""

GRANT_AGENCY_SUMMARY = f"""
    WITH grants AS (
        SELECT pmid, year, coalesce({sql.normalize_text("g.agency")}, 'unknown') AS agency, {sql.normalize_text("g.grantid")} AS id
        FROM (SELECT pmid, year, unnest(article.grantlist."grant") AS g FROM {sql.CURRENT_RECORDS})
        WHERE g IS NOT NULL)
    SELECT agency, count(DISTINCT pmid) AS citations, count(DISTINCT id) AS grants,
        count(DISTINCT pmid) FILTER (agencies > 1) AS cofunded, min(year) AS first_year, max(year) AS last_year
    FROM grants JOIN (SELECT pmid, count(DISTINCT agency) AS agencies FROM grants GROUP BY pmid) USING (pmid)
    GROUP BY agency"""
