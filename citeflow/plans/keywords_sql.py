"""DuckDB SQL equivalents of the ``keywords`` plans."""

from citeflow.plans import common_sql as sql

FLAT_KEYWORDS = f"""
    SELECT record_id, pmid, article.articletitle AS article_title, {sql.join_values(sql.KEYWORDS)} AS keywords
    FROM citations"""

KEYWORDS_BY_RECORD = f"""
    SELECT record_id, pmid, article.articletitle AS article_title,
        CASE WHEN {sql.count_non_null(sql.KEYWORDS)} > 0 THEN {sql.join_values(sql.KEYWORDS)} END AS keywords
    FROM citations"""

KEYWORD_ROWS = f"""
    SELECT record_id, group_no, keyword_no, pmid, g._owner AS owner, k._value AS keyword, k._majortopicyn AS major_topic
    FROM (
        SELECT *, {sql.unnest_with_position("g.keyword", "k", "keyword_no")}
        FROM (SELECT record_id, pmid, {sql.unnest_with_position("keywordlist", "g", "group_no")} FROM citations))"""

KEYWORD_ROWS_WITH_NULLS = """
    SELECT record_id, pmid, article.articletitle AS article_title, k._value AS keyword
    FROM (
        SELECT *, unnest(coalesce(g.keyword, [NULL])) AS k
        FROM (SELECT *, unnest(coalesce(keywordlist, [NULL])) AS g FROM citations))"""

KEYWORDS_BY_ID = f"""
    SELECT pmid, first(article.articletitle ORDER BY record_id) AS article_title,
        string_agg(keyword, '|' ORDER BY record_id, group_no, keyword_no) AS keywords, count(keyword) AS keyword_count
    FROM citations LEFT JOIN ({KEYWORD_ROWS}) USING (record_id, pmid)
    GROUP BY pmid"""

RISING_KEYWORDS = f"""
    WITH yearly AS (
        SELECT year, {sql.normalize_text("text")} AS keyword, count(DISTINCT pmid) AS citations
        FROM (SELECT pmid, year, unnest({sql.KEYWORDS}) AS text FROM {sql.CURRENT_RECORDS})
        WHERE year IS NOT NULL AND keyword IS NOT NULL
        GROUP BY ALL),
    compared AS (
        SELECT this.*, coalesce(earlier.citations, 0) AS previous
        FROM yearly this LEFT JOIN yearly earlier ON earlier.keyword = this.keyword AND earlier.year = this.year - 1)
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY citations - previous DESC, keyword)::INT AS rank,
        keyword, citations, previous
    FROM compared WHERE citations > previous
    QUALIFY rank <= 10"""
