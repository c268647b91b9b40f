"""DuckDB SQL equivalents of the ``headings`` plans."""

from citeflow.plans import common_sql as sql

HEADING_COOCCURRENCE = f"""
    WITH assigned AS (SELECT *, count(*) OVER (PARTITION BY heading) AS alone FROM {sql.ASSIGNED_HEADINGS})
    SELECT a.heading AS heading_a, b.heading AS heading_b, count(*) AS citations,
        count(*) * (SELECT count(DISTINCT pmid) FROM assigned) / (a.alone * b.alone) AS lift
    FROM assigned a JOIN assigned b ON a.pmid = b.pmid AND a.heading < b.heading
    GROUP BY a.heading, b.heading, a.alone, b.alone HAVING count(*) >= 5"""

HEADING_ROLLUP_COUNTS = f"""
    WITH RECURSIVE subtrees(top, heading) AS (
        SELECT heading_ui, heading_ui FROM heading_tree
        UNION
        SELECT top, heading_ui FROM subtrees JOIN heading_tree ON parent_ui = heading)
    SELECT top AS heading_ui, count(DISTINCT heading) AS subtree_size,
        count(DISTINCT pmid) FILTER (heading = top) AS direct_citations, count(DISTINCT pmid) AS total_citations
    FROM subtrees LEFT JOIN {sql.ASSIGNED_HEADINGS} USING (heading)
    GROUP BY top"""
