"""DuckDB SQL equivalents of the ``drugs`` plans."""

from citeflow.plans import common_sql as sql

DRUG_ALIASES = f"""
    SELECT *, count(*) OVER (PARTITION BY alias) AS drugs_sharing
    FROM (
        SELECT drug, {sql.normalize_text("item")} AS alias, bool_or(kind = 'brand') AS is_brand,
            bool_or(kind = 'generic') AS is_generic
        FROM (
            SELECT drug, 'label' AS kind, drug AS item FROM drugs
            UNION ALL SELECT drug, 'brand', unnest(string_split(brand, ',')) FROM drugs
            UNION ALL SELECT drug, 'generic', unnest(string_split(generic, ',')) FROM drugs)
        WHERE alias IS NOT NULL
        GROUP BY ALL)"""

DRUG_CITATIONS = f"""
    SELECT drug, pmid, bool_or(is_heading) AS by_heading, bool_or(NOT is_heading) AS by_chemical,
        coalesce(bool_or(flag = 'Y'), false) AS is_major, year
    FROM drugs JOIN (
        SELECT pmid, year, h.descriptorname._ui AS mesh, true AS is_heading, h.descriptorname._majortopicyn AS flag
        FROM (SELECT pmid, year, unnest({sql.HEADINGS}) AS h FROM {sql.CURRENT_RECORDS})
        UNION ALL
        SELECT pmid, year, unnest({sql.CHEMICAL_IDS}), false, NULL FROM {sql.CURRENT_RECORDS}) USING (mesh)
    GROUP BY drug, pmid, year"""

DRUG_TREND = f"""
    SELECT drug, year, citations, citations / total AS share,
        sum(citations) OVER (PARTITION BY drug ORDER BY year)::BIGINT AS citations_to_date
    FROM (SELECT drug, year, count(*) AS citations FROM ({DRUG_CITATIONS}) GROUP BY ALL)
    JOIN (SELECT year, count(*) AS total FROM {sql.CURRENT_RECORDS} GROUP BY year) USING (year)"""

LEADING_AUTHORS = f"""
    SELECT drug, row_number() OVER (PARTITION BY drug ORDER BY count(*) DESC, name)::INT AS rank, name,
        count(*) AS citations, max(links.year) AS last_year
    FROM ({DRUG_CITATIONS}) links JOIN {sql.AUTHORSHIPS} USING (pmid)
    GROUP BY drug, name QUALIFY rank <= 10"""

DRUG_TRIALS = f"""
    SELECT drug, nct_id, min(alias) AS alias, overall_status
    FROM (SELECT nct_id, overall_status, unnest(intervention_names) AS intervention FROM {sql.TRIALS})
    JOIN ({DRUG_ALIASES}) ON {sql.contains_word("intervention", "alias")}
    GROUP BY drug, nct_id, overall_status"""

EVIDENCE_SUMMARY = f"""
    WITH literature AS (
        SELECT drug, count(*) AS citations, count(DISTINCT journal_id) AS journals, min(year) AS first_year,
            max(year) AS last_year
        FROM ({DRUG_CITATIONS}) JOIN (SELECT pmid, journal_id FROM {sql.CURRENT_RECORDS}) USING (pmid) GROUP BY drug),
    tested AS (
        SELECT drug, count(*) AS trials, count(*) FILTER ({sql.normalize_text("overall_status")} = 'recruiting') AS recruiting
        FROM ({DRUG_TRIALS}) GROUP BY drug)
    SELECT DISTINCT drug, coalesce(citations, 0) AS citations, coalesce(journals, 0) AS journals, first_year, last_year,
        coalesce(trials, 0) AS trials, coalesce(recruiting, 0) AS recruiting_trials
    FROM drugs LEFT JOIN literature USING (drug) LEFT JOIN tested USING (drug)"""

BILLING_CODES = f"""
    WITH codes AS (
        SELECT DISTINCT drug, upper(trim(item, ' ')) AS code
        FROM (SELECT drug, unnest(string_split(hcpcs, ',')) AS item FROM drugs) WHERE code <> '')
    SELECT drug, coalesce(code, '') AS code, count(code) OVER (PARTITION BY code) AS drugs_sharing,
        * EXCLUDE (drug, code)
    FROM (
        SELECT drug,
            string_agg(DISTINCT folded_type, '|' ORDER BY folded_type) AS drug_types,
            string_agg(DISTINCT {sql.normalize_text("item")}, '|' ORDER BY {sql.normalize_text("item")}) AS forms,
            bool_or(COLUMNS('^(filter|show)_'))
        FROM (
            SELECT *, {sql.normalize_text("drug_type")} AS folded_type, unnest(string_split(coalesce(form, ''), '/')) AS item
            FROM drugs)
        GROUP BY drug)
    LEFT JOIN codes USING (drug)"""
