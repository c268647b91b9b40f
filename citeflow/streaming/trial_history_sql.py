"""DuckDB SQL that computes the final output of the ``trial_history`` stream as one batch query over all pages."""

from citeflow.plans import common_sql as sql

STATUS_CHANGES = f"""
    SELECT nct_id, row_number() OVER (PARTITION BY nct_id ORDER BY fetched_at, page_id, entry_no)::INT AS change_no,
        status, previous_status, fetched_at AS seen_at
    FROM (
        SELECT *, lag(status) OVER (PARTITION BY nct_id ORDER BY fetched_at, page_id, entry_no) AS previous_status
        FROM (SELECT *, {sql.normalize_text("overall_status")} AS status FROM {sql.TRIAL_ENTRIES})
        WHERE nct_id IS NOT NULL AND status IS NOT NULL)
    WHERE status IS DISTINCT FROM previous_status"""
