"""Tests that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from citeflow.plans import (
    authors,
    authors_sql,
    drugs,
    drugs_sql,
    headings,
    headings_sql,
    keywords,
    keywords_sql,
    networks,
    networks_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    search,
    search_sql,
    trends,
    trends_sql,
    trials,
    trials_sql,
)
from citeflow.streaming import trial_history, trial_history_sql
from tests.support.warehouse import assert_same_rows

SQL_BY_JOB = {
    authors.author_identifier_conflicts: authors_sql.IDENTIFIER_CONFLICTS,
    authors.author_profiles: authors_sql.AUTHOR_PROFILES,
    drugs.drug_aliases: drugs_sql.DRUG_ALIASES,
    drugs.drug_billing_codes: drugs_sql.BILLING_CODES,
    drugs.drug_citations: drugs_sql.DRUG_CITATIONS,
    drugs.drug_evidence_summary: drugs_sql.EVIDENCE_SUMMARY,
    drugs.drug_leading_authors: drugs_sql.LEADING_AUTHORS,
    drugs.drug_trend_by_year: drugs_sql.DRUG_TREND,
    drugs.drug_trials: drugs_sql.DRUG_TRIALS,
    headings.heading_cooccurrence: headings_sql.HEADING_COOCCURRENCE,
    headings.heading_rollup_counts: headings_sql.HEADING_ROLLUP_COUNTS,
    keywords.flatten_keywords: keywords_sql.FLAT_KEYWORDS,
    keywords.flatten_keywords_by_regrouping: keywords_sql.KEYWORDS_BY_RECORD,
    keywords.keyword_rows: keywords_sql.KEYWORD_ROWS,
    keywords.keyword_rows_keep_null: keywords_sql.KEYWORD_ROWS_WITH_NULLS,
    keywords.regroup_keywords_by_id: keywords_sql.KEYWORDS_BY_ID,
    keywords.rising_keywords: keywords_sql.RISING_KEYWORDS,
    networks.author_h_index: networks_sql.AUTHOR_H_INDEX,
    networks.coauthor_pairs: networks_sql.COAUTHOR_PAIRS,
    quality.field_coverage_by_year: quality_sql.FIELD_COVERAGE,
    quality.nameless_authors: quality_sql.NAMELESS_AUTHORS,
    quality.profile_author_rows: quality_sql.AUTHOR_ROW_PROFILE,
    quality.publish_date_profile: quality_sql.PUBLISH_DATE_PROFILE,
    quality.repeated_ids: quality_sql.REPEATED_IDS,
    records.ascii_abstracts: records_sql.ASCII_ABSTRACTS,
    records.calendar_dates: records_sql.CALENDAR_DATES,
    records.heading_qualifier_rows: records_sql.HEADING_QUALIFIER_ROWS,
    records.investigator_rows: records_sql.INVESTIGATOR_ROWS,
    records.normalize_citations: records_sql.AUTHOR_ROWS,
    records.normalize_extended: records_sql.EXTENDED_AUTHOR_ROWS,
    records.publication_dates: records_sql.PUBLICATION_DATES,
    search.archive_search_datasets: search_sql.SEARCH_DATASETS,
    search.count_search_hits: search_sql.HIT_COUNTS,
    search.fetch_by_ids: search_sql.FETCHED_CITATIONS,
    search.run_saved_searches: search_sql.SAVED_SEARCH_HITS,
    search.search_all_terms: search_sql.HITS_WITH_ALL_TERMS,
    search.search_any_field: search_sql.DRUG_MENTIONS,
    search.search_recent: search_sql.RECENT_DISEASE_CITATIONS,
    search.search_top20: search_sql.FIRST_PAGES,
    search.search_with_narrower_headings: search_sql.HITS_WITH_NARROWER_HEADINGS,
    search.term_coverage: search_sql.TERM_COVERAGE,
    trends.country_year_share: trends_sql.COUNTRY_YEAR_SHARE,
    trends.grant_agency_summary: trends_sql.GRANT_AGENCY_SUMMARY,
    trends.journal_year_summary: trends_sql.JOURNAL_YEAR_SUMMARY,
    trial_history.stream_trial_status_changes: trial_history_sql.STATUS_CHANGES,
    trials.load_trial_pages: trials_sql.TRIAL_ENTRIES,
    trials.trial_activity_by_year: trials_sql.TRIAL_ACTIVITY,
    trials.trial_page_gaps: trials_sql.PAGE_GAPS,
    trials.trial_publications: trials_sql.TRIAL_PUBLICATIONS,
    trials.upsert_trials: trials_sql.CURRENT_TRIALS,
}

SIZE_ADAPTIVE_JOBS = (
    drugs.drug_citations,
    drugs.drug_trials,
    headings.heading_rollup_counts,
    networks.coauthor_pairs,
    quality.repeated_ids,
    search.fetch_by_ids,
    search.search_any_field,
    search.search_top20,
    search.term_coverage,
    trial_history.stream_trial_status_changes,
)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, warehouse, job):
    expected = warehouse.query(SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(spark, warehouse.dir), expected)


@pytest.mark.parametrize("job", SIZE_ADAPTIVE_JOBS)
def test_large_input_plan_matches_reference_sql(spark, odd, as_if_large, job):
    assert_same_rows(job(spark, odd.dir), odd.query(SQL_BY_JOB[job]))
