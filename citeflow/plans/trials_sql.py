"""DuckDB SQL equivalents of the ``trials`` plans."""

from citeflow.plans import common_sql as sql

TRIAL_ENTRIES = f"SELECT * EXCLUDE (crawl_id, fetched_at) FROM {sql.TRIAL_ENTRIES}"

CURRENT_TRIALS = f"""
    SELECT nct_id, brief_title, overall_status, {sql.strict_date("start_date")} AS start_date,
        {sql.strict_date("completion_date")} AS completion_date, first_seen, fetched_at AS last_seen
    FROM {sql.TRIALS}
    JOIN (SELECT nct_id, min(fetched_at) AS first_seen FROM {sql.TRIAL_ENTRIES} GROUP BY nct_id) USING (nct_id)"""

PAGE_GAPS = f"""
    WITH pages AS (
        SELECT crawl_id, page_from, CASE WHEN json_type(trials) = 'ARRAY' THEN json_array_length(trials) END AS entries
        FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.trials') AS trials FROM trial_pages)),
    missing AS (
        SELECT crawl_id, unnest(generate_series(0, max(page_from), 50)) AS page_from FROM pages GROUP BY crawl_id
        EXCEPT
        SELECT crawl_id, page_from FROM pages WHERE entries IS NOT NULL)
    SELECT crawl_id, count(*) AS requests, count(*) - count(entries) AS failed,
        (SELECT count(*) FROM missing WHERE missing.crawl_id = pages.crawl_id) AS missing_pages,
        (SELECT min(page_from) FROM missing WHERE missing.crawl_id = pages.crawl_id) AS first_missing,
        count(*) FILTER (entries = 0) > 0 AS reached_end,
        (SELECT count(DISTINCT nct_id) FROM {sql.TRIAL_ENTRIES} e WHERE e.crawl_id = pages.crawl_id) AS trials
    FROM pages GROUP BY crawl_id"""

_ACCESSIONS = f"flatten({sql.pluck('article.databanklist.databank', 'accessionnumberlist.accessionnumber')})"

TRIAL_PUBLICATIONS = f"""
    SELECT nct_id, overall_status, count(DISTINCT pmid) AS citations, min(year) AS first_year
    FROM {sql.TRIALS}
    LEFT JOIN (SELECT pmid, year, unnest({_ACCESSIONS}) AS accession FROM {sql.CURRENT_RECORDS})
        ON {sql.normalize_text("accession")} = {sql.normalize_text("nct_id")}
    GROUP BY nct_id, overall_status"""

TRIAL_ACTIVITY = f"""
    SELECT year(started)::INT AS start_year, coalesce({sql.normalize_text("overall_status")}, 'unknown') AS status,
        count(*) AS trials, count(*) FILTER (days >= 0) AS timed_trials, median(days) FILTER (days >= 0) AS median_days
    FROM (
        SELECT overall_status, {sql.strict_date("start_date")} AS started,
            {sql.strict_date("completion_date")} - started AS days
        FROM {sql.TRIALS})
    WHERE started IS NOT NULL
    GROUP BY ALL"""
