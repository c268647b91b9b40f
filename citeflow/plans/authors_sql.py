"""DuckDB reference queries for the ``authors`` jobs that need no graph traversal."""

from citeflow.plans import common_sql as sql

AUTHOR_PROFILES = f"""
    SELECT name, count(DISTINCT pmid) AS citations, count(DISTINCT journal_id) AS journals,
        min(year) AS first_year, max(year) AS last_year,
        first(affiliation ORDER BY affiliation IS NULL, year DESC NULLS LAST, pmid DESC, author_no)
            AS latest_affiliation
    FROM (
        SELECT *, {sql.drop_nulls(sql.pluck("author.affiliationinfo", "affiliation"))}[1] AS affiliation
        FROM {sql.AUTHOR_ENTRIES})
    GROUP BY name"""

IDENTIFIER_CONFLICTS = f"""
    SELECT identifier, count(DISTINCT lastname) AS lastname_count,
        string_agg(DISTINCT lastname, '|' ORDER BY lastname) AS lastnames, count(DISTINCT pmid) AS citations
    FROM (
        SELECT pmid, {sql.normalize_text("author.lastname")} AS lastname,
            {sql.normalize_text("replace(split_part(author.identifier._value, '/', -1), '-', '')")} AS identifier
        FROM {sql.AUTHOR_ENTRIES})
    WHERE identifier IS NOT NULL
    GROUP BY identifier HAVING lastname_count > 1"""
