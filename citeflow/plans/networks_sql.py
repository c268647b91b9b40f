"""DuckDB SQL equivalents of the non-iterative ``networks`` plans."""

from citeflow.plans import common_sql as sql

COAUTHOR_PAIRS = f"""
    WITH authorships AS {sql.AUTHORSHIPS}
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS citations,
        min(a.year) AS first_year, max(a.year) AS last_year
    FROM authorships a JOIN authorships b ON a.pmid = b.pmid AND a.name < b.name
    GROUP BY a.name, b.name HAVING count(*) > 1"""

AUTHOR_H_INDEX = f"""
    WITH cited AS (
        SELECT link.pmid._value AS pmid, count(DISTINCT source) AS times
        FROM (SELECT pmid AS source, unnest(commentscorrectionslist.commentscorrections) AS link FROM {sql.CURRENT_RECORDS})
        WHERE link._reftype = 'Cites' AND link.pmid._value <> source
        GROUP BY 1),
    papers AS (
        SELECT name, coalesce(times, 0) AS times,
            row_number() OVER (PARTITION BY name ORDER BY times DESC NULLS LAST) AS place
        FROM {sql.AUTHORSHIPS} LEFT JOIN cited USING (pmid))
    SELECT name, count(*) AS papers, sum(times)::BIGINT AS times_cited, count(*) FILTER (times >= place) AS h_index
    FROM papers GROUP BY name"""
