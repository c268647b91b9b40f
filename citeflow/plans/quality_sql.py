"""DuckDB SQL equivalents of the ``quality`` plans."""

from citeflow.plans import common_sql as sql
from citeflow.plans.records_sql import AUTHOR_ROWS

AUTHOR_ROW_PROFILE = f"""
    SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
        min(value) AS min_value, max(value) AS max_value,
        min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
    FROM ({AUTHOR_ROWS}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name"""

REPEATED_IDS = """
    SELECT pmid, count(*) AS records, count(DISTINCT [version]) AS versions,
        count(DISTINCT [article.articletitle]) AS titles, count(DISTINCT file_no) AS files,
        first(record_id ORDER BY version DESC NULLS LAST, record_id DESC) AS current_record_id
    FROM citations GROUP BY pmid HAVING count(*) > 1"""

NAMELESS_AUTHORS = f"""
    SELECT record_id, author_no, pmid, author.collectivename AS collective_name, author.forename,
        CASE WHEN author.collectivename IS NULL THEN 'incomplete' ELSE 'collective' END AS kind,
        {sql.count_non_null(sql.pluck(sql.AUTHORS, "lastname"))}::INT AS named_authors
    FROM (SELECT *, {sql.unnest_with_position(sql.AUTHORS, "author", "author_no")} FROM citations)
    WHERE author IS NOT NULL AND author.lastname IS NULL"""

PUBLISH_DATE_PROFILE = f"""
    SELECT CASE WHEN publish_date IS NULL THEN 'missing' ELSE coalesce(strftime(day, '%Y-%m'), 'invalid') END AS period,
        count(*) AS author_rows, count(DISTINCT record_id) AS records, min(day) AS first_date, max(day) AS last_date
    FROM (SELECT *, {sql.strict_date("publish_date")} AS day, unnest({sql.AUTHORS}) AS author FROM {sql.RECORDS})
    WHERE author IS NOT NULL
    GROUP BY ALL"""

_AFFILIATIONS = sql.pluck(
    f"flatten({sql.pluck(sql.AUTHORS, 'affiliationinfo')})", "affiliation"
)

FIELD_COVERAGE = f"""
    SELECT coalesce(year::VARCHAR, 'unknown') AS year, count(*) AS records,
        count(*) FILTER ({sql.count_non_null(sql.AUTHORS)} > 0) AS with_authors,
        count(*) FILTER ({sql.count_non_null(_AFFILIATIONS)} > 0) AS with_affiliation,
        count(*) FILTER ({sql.count_non_null(sql.pluck(sql.AUTHORS, "identifier._value"))} > 0) AS with_identifier,
        count(*) FILTER ({sql.count_non_null(sql.ABSTRACT_TEXTS)} > 0) AS with_abstract,
        count(*) FILTER ({sql.count_non_null(sql.HEADING_IDS)} > 0) AS with_headings,
        count(*) FILTER ({sql.count_non_null(sql.KEYWORDS)} > 0) AS with_keywords
    FROM {sql.RECORDS} GROUP BY 1"""
