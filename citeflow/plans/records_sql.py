"""DuckDB SQL equivalents of the ``records`` plans."""

from citeflow.plans import common_sql as sql

_AUTHOR_COLUMNS = f"""
    year_text AS year,
    pmid || '_' || version AS pmid,
    article.journal.issn._issntype || '_' || article.journal.issn._value AS journal_issn,
    article.articletitle AS article_title,
    article.journal.title AS journal_title,
    publish_date AS journal_publish_date,
    medlinejournalinfo.country AS journal_country,
    {sql.join_values(sql.HEADING_IDS)} AS mesh_headings,
    {sql.join_values(sql.KEYWORDS)} AS keywords,
    {sql.join_values(sql.pluck("author.affiliationinfo", "affiliation"))} AS affiliation,
    coalesce(author.identifier._source || '_' || author.identifier._value, author.identifier._source,
        author.identifier._value) AS author_identifier,
    author.lastname, author.forename, author.suffix, author.initials"""

_ENTRIES = f"(SELECT *, {sql.unnest_with_position(sql.AUTHORS, 'author', 'author_no')} FROM {sql.RECORDS})"

AUTHOR_ROWS = f"SELECT {_AUTHOR_COLUMNS} FROM {_ENTRIES} WHERE author IS NOT NULL"

AUTHOR_ROWS_WITH_ORIGIN = f"SELECT record_id, file_no, {_AUTHOR_COLUMNS} FROM {_ENTRIES} WHERE author IS NOT NULL"

NUMBERED_AUTHOR_ROWS = f"SELECT record_id, author_no, {_AUTHOR_COLUMNS} FROM {_ENTRIES} WHERE author IS NOT NULL"

EXTENDED_AUTHOR_ROWS = f"""
    SELECT record_id, author_no, {_AUTHOR_COLUMNS},
        author.collectivename AS collective_name,
        {sql.join_values(sql.pluck('article.grantlist."grant"', "grantid"))} AS grant_ids,
        {sql.join_values(sql.CHEMICAL_IDS)} AS chemicals,
        {sql.join_values(sql.ABSTRACT_TEXTS)} AS abstract
    FROM {_ENTRIES}
    WHERE author IS NOT NULL AND (keywordlist IS NOT NULL OR meshheadinglist IS NOT NULL)"""

PUBLICATION_DATES = f"""
    SELECT record_id, article_date, pub_date, medline_date, publish_date, year_text AS year FROM {sql.RECORDS}"""

CALENDAR_DATES = f"""
    SELECT record_id, calendar_date,
        CASE WHEN article_date IS NOT NULL THEN 'ArticleDate' WHEN pub_date IS NOT NULL THEN 'PubDate'
            WHEN medline_date IS NOT NULL THEN 'MedlineDate' END AS source,
        true_date IS DISTINCT FROM publish_date AS month_changed
    FROM {sql.RECORDS}"""

ASCII_ABSTRACTS = f"""
    SELECT record_id,
        regexp_replace(title, '[^[:ascii:]]', '', 'g') AS ascii_title,
        regexp_replace(abstract, '[^[:ascii:]]', '', 'g') AS ascii_abstract,
        len(regexp_extract_all(concat(title, abstract), '[^[:ascii:]]'))::INT AS removed
    FROM (SELECT *, article.articletitle AS title, {sql.join_values(sql.ABSTRACT_TEXTS)} AS abstract FROM citations)"""

INVESTIGATOR_ROWS = f"""
    SELECT record_id, investigator_no, pmid, i.lastname, i.forename, i.suffix, i.initials,
        i.affiliationinfo.affiliation,
        coalesce(len(list_filter({sql.AUTHORS}, lambda a:
            {sql.normalize_text("a.lastname")} = {sql.normalize_text("i.lastname")}
            AND {sql.normalize_text("a.forename")} IS NOT DISTINCT FROM {sql.normalize_text("i.forename")})) > 0, false) AS also_author
    FROM (SELECT *, {sql.unnest_with_position("investigatorlist.investigator", "i", "investigator_no")} FROM citations)
    WHERE i IS NOT NULL"""

HEADING_QUALIFIER_ROWS = f"""
    WITH headings AS (SELECT record_id, {sql.unnest_with_position(sql.HEADINGS, "h", "heading_no")} FROM citations),
    qualifiers AS (SELECT record_id, heading_no, {sql.unnest_with_position("h.qualifiername", "q", "qualifier_no")} FROM headings)
    SELECT record_id, heading_no, coalesce(qualifier_no, 0) AS qualifier_no,
        h.descriptorname._ui AS heading_id, h.descriptorname._value AS heading_name,
        q._ui AS qualifier_id, q._value AS qualifier_name,
        coalesce(h.descriptorname._majortopicyn = 'Y' OR q._majortopicyn = 'Y', false) AS is_major
    FROM headings LEFT JOIN (SELECT * FROM qualifiers WHERE q IS NOT NULL) USING (record_id, heading_no)
    WHERE h IS NOT NULL"""
