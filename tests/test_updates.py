"""Tests that merging update files and registry pages into stored tables is order-independent and idempotent."""

import json
import os

from citeflow.plans import records_sql, search, search_sql, trials, trials_sql, updates
from tests.support import plain_xml
from tests.support.plain import split_into_batches, drop_columns
from tests.support.plain_xml import get_nested_value, collect_nested_values
from tests.support.warehouse import assert_same_rows, write_delivery_files, collect_rows


def expected_deletions(files):
    return [
        (file["file_no"], *deletion)
        for file in plain_xml.deduplicate_files(files)
        for deletion in plain_xml.parse_deletions(file)
    ]


def reference_merge(warehouse):
    sorted_records = sorted(
        warehouse.rows("citations"), key=lambda record: record["record_id"]
    )
    state = {
        (record["pmid"], record["version"] or 1): (None, record)
        for record in sorted_records
    }
    state |= plain_xml.get_latest_changes(warehouse.rows("update_files"))
    return {
        key: (file_no, record) for key, (file_no, record) in state.items() if record
    }


def test_reads_deletion_notices(spark, warehouse):
    expected = expected_deletions(warehouse.rows("update_files"))
    assert expected
    assert_same_rows(updates.read_deletion_notices(spark, warehouse.dir), expected)


def test_list_deletions_deduplicates_redelivered_raw_files(spark, odd, tmp_path):
    files = odd.rows("update_files")
    write_delivery_files(files, tmp_path / "first")
    write_delivery_files(files[:9], tmp_path / "again")
    assert_same_rows(
        updates.list_deletions(spark, f"{tmp_path}/*/*"), expected_deletions(files)
    )


def test_updates_are_applied_in_file_number_order(spark, warehouse):
    expected = [
        (
            *key,
            file_no,
            get_nested_value(record, "article.articletitle"),
            "|".join(
                collect_nested_values(
                    record, "meshheadinglist.meshheading.descriptorname._ui"
                )
            )
            or None,
        )
        for key, (file_no, record) in reference_merge(warehouse).items()
    ]
    assert_same_rows(updates.apply_update_files(spark, warehouse.dir), expected)


def test_out_of_order_and_duplicate_deliveries_produce_same_full_records(
    spark, odd, tmp_path
):
    files = plain_xml.deduplicate_files(odd.rows("update_files"))
    output_dir = str(tmp_path / "out")
    earlier_dir, later_dir = (
        write_delivery_files(batch, tmp_path / f"in{batch_no}")
        for batch_no, batch in enumerate([files[:3], files[3:]])
    )
    for input_dir in (later_dir, earlier_dir, earlier_dir):
        merged_df = updates.merge_updates(
            spark, odd.path("citations"), input_dir, output_dir
        )
    actual = {
        (row["pmid"], row["version"]): (row["update_file_no"], row["article"])
        for row in collect_rows(merged_df)
    }
    assert merged_df.count() == len(actual)
    assert actual == {
        key: (file_no, record["article"])
        for key, (file_no, record) in reference_merge(odd).items()
    }
    reject_reasons = [
        row["fault"]
        for row in collect_rows(spark.read.parquet(f"{output_dir}/rejects"))
    ]
    assert set(reject_reasons) == {"cut_off", "malformed", "no_pmid"}
    pmids = [
        record["pmid"] for file in files for record in plain_xml.parse_records(file)
    ]
    assert reject_reasons.count("no_pmid") == pmids.count(None)


def make_merged_warehouse(warehouse, make_warehouse):
    """Return a warehouse built from the reference merge, and the update file numbers indexed by record ID."""
    merged_items = list(reference_merge(warehouse).items())
    citations = [
        record | {"record_id": record_id, "version": key[1]}
        for record_id, (key, (_, record)) in enumerate(merged_items)
    ]
    merged_warehouse = make_warehouse(
        citations=citations, saved_searches=warehouse.rows("saved_searches")
    )
    return merged_warehouse, [file_no for _, (file_no, _) in merged_items]


def test_saved_searches_run_on_merged_table(spark, odd, make_warehouse, tmp_path):
    odd.write_part(
        "saved_searches",
        odd.rows("saved_searches"),
        tmp_path / "saved_searches.parquet",
    )
    merged_df = updates.merge_updates(
        spark, odd.path("citations"), odd.path("update_files"), str(tmp_path)
    )
    assert merged_df.select("record_id").distinct().count() == merged_df.count()
    expected = make_merged_warehouse(odd, make_warehouse)[0].query(
        search_sql.SAVED_SEARCH_HITS
    )
    assert any(hit not in expected for hit in odd.query(search_sql.SAVED_SEARCH_HITS))
    assert_same_rows(search.run_saved_searches(spark, str(tmp_path)), expected)


def test_base_table_refresh_handles_late_and_duplicate_updates(
    spark, warehouse, make_warehouse, tmp_path
):
    merged_warehouse, file_nos = make_merged_warehouse(warehouse, make_warehouse)
    rows = merged_warehouse.query(
        f"SELECT * EXCLUDE author_no, author_no FROM ({records_sql.NUMBERED_AUTHOR_ROWS}) WHERE year >= '2000'"
    )
    expected = drop_columns(
        [row | {"update_file_no": file_nos[row["record_id"]]} for row in rows],
        "record_id",
    )
    later_files = plain_xml.deduplicate_files(warehouse.rows("update_files"))[3:]
    for source in (
        make_warehouse(citations=warehouse.rows("citations"), update_files=later_files),
        warehouse,
    ):
        refreshed_df = updates.refresh_base_table(spark, source.dir, str(tmp_path))
    assert_same_rows(refreshed_df, expected)


def test_malformed_pages_and_string_encoded_trials_produce_no_entries(spark, tmp_path):
    # Synthetic pages: the first three are not valid JSON objects; the last contains objects encoded as strings.
    page = '{"trials": [{"nct_id": "X"}]}'
    bodies = [f'{page}, "x": 1', f"{page}, {page}", f'{page}, {{"seal": "1"}}]']
    bodies.append(r'{"trials": ["{\"nct_id\": \"X\"}", "\u007b}", {"nct_id": "{Y"}]}')
    input_dir = write_delivery_files(
        [
            {"file_name": f"page{n}.json", "content": body}
            for n, body in enumerate(bodies)
        ],
        tmp_path / "in",
    )
    entries_df = trials.store_trial_entries(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(entries_df.select("page_id", "entry_no", "nct_id"), [(3, 3, "{Y")])
    assert spark.read.parquet(f"{tmp_path}/out/rejects.parquet").count() == 3


def test_trial_page_merge_is_order_independent(spark, odd, tmp_path):
    for batch_no, pages in enumerate(split_into_batches(odd.rows("trial_pages"), 3)):
        odd.write_part("trial_pages", pages, tmp_path / f"{batch_no}.parquet")
    for batch_no in (2, 0, 1, 0):
        merged_df = trials.merge_trial_pages(
            spark, f"{tmp_path}/{batch_no}.parquet", f"{tmp_path}/out"
        )
    assert_same_rows(merged_df, odd.query(trials_sql.CURRENT_TRIALS))
    bad_page_count = sum(crawl["failed"] for crawl in odd.query(trials_sql.PAGE_GAPS))
    missing_id_count = sum(
        entry["nct_id"] is None for entry in odd.query(trials_sql.TRIAL_ENTRIES)
    )
    reject_counts_df = (
        spark.read.parquet(f"{tmp_path}/out/rejects").groupBy("fault").count()
    )
    assert_same_rows(
        reject_counts_df,
        [("bad_page", bad_page_count), ("no_nct_id", missing_id_count)],
    )


def test_ingests_pages_from_raw_json_files(spark, tmp_path):
    # Synthetic pages; the third is intentionally truncated.
    bodies = [
        json.dumps({"trials": [{"nct_id": "N1", "brief_title": "old"}]}, indent=2),
        json.dumps(
            {
                "trials": [
                    7,
                    {"nct_id": "N1", "interventions": [{"intervention_name": "x"}]},
                ]
            }
        ),
        '{"trials": [{"nct_id": "N2"}',
    ]
    input_dir = write_delivery_files(
        [
            {"file_name": f"page{n}.json", "content": body}
            for n, body in enumerate(bodies)
        ],
        tmp_path / "in",
    )
    os.utime(f"{input_dir}/page1.json", (1000, 1000))
    entries_df = trials.store_trial_entries(spark, input_dir, f"{tmp_path}/entries")
    assert_same_rows(
        entries_df.select("page_id", "entry_no", "brief_title", "intervention_names"),
        [(0, 1, "old", None), (1, 2, None, ["x"])],
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/entries/rejects.parquet")
    assert_same_rows(rejects_df.select("page_id", "body"), [(2, bodies[2])])
    assert_same_rows(
        trials.merge_trial_pages(spark, input_dir, f"{tmp_path}/trials").select(
            "brief_title"
        ),
        [("old",)],
    )
