"""Tests that each stream produces the same table regardless of batching, file order, replays or failures."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from citeflow import filesystem
from citeflow.config import RunConfig
from citeflow.streaming import base_table, trial_history, trial_history_sql, update_feed
from citeflow.streaming.arrivals import TriggerConfig
from tests.support import plain_xml
from tests.support.plain import expected_author_rows, fold, split_into_batches
from tests.support.plain_xml import get_nested_value, collect_nested_values
from tests.support.warehouse import assert_same_rows, write_delivery_files


def plain_base_table(warehouse, make_warehouse):
    rows = expected_author_rows(make_warehouse, warehouse.rows("baseline_files"))
    return [row for row in rows if (row["year"] or "") >= "2000"]


def plain_changes(warehouse, _):
    changes = plain_xml.get_latest_changes(warehouse.rows("update_files")).items()
    return [
        (
            *key,
            file_no,
            record is None,
            get_nested_value(record, "article.articletitle"),
        )
        for key, (file_no, record) in changes
    ]


def plain_alerts(warehouse, _):
    terms = {
        (row["list_name"], fold(row["term"]))
        for row in warehouse.rows("search_terms")
        if fold(row["term"])
    }
    matches = defaultdict(list)
    for record in (
        record
        for file in warehouse.rows("update_files")
        for record in plain_xml.parse_records(file)
    ):
        descriptors = set(
            map(
                fold,
                collect_nested_values(
                    record, "meshheadinglist.meshheading.descriptorname._value"
                ),
            )
        )
        for list_name, term in terms:
            if term in descriptors and record["pmid"] is not None:
                matches[list_name, record["pmid"]].append((record["file_no"], term))
    return [(*key, *min(hits)) for key, hits in matches.items()]


def plain_daily_counts(warehouse, _):
    counts_by_day = defaultdict(Counter)
    for file in plain_xml.deduplicate_files(warehouse.rows("update_files")):
        valid_count = len(plain_xml.parse_valid_elements(file["content"]))
        total_count = len(plain_xml.parse_elements(file["content"]))
        counts_by_day[file["published_at"].date()].update(
            files=1,
            readable=valid_count,
            unreadable=total_count - valid_count,
            deletions=len(plain_xml.parse_deletions(file)),
        )
    return [{"day": day, **counts} for day, counts in counts_by_day.items()]


def plain_history(warehouse, _):
    return warehouse.query(trial_history_sql.STATUS_CHANGES)


STREAMS = {
    base_table.stream_base_table: ("baseline_files", plain_base_table),
    update_feed.stream_citation_changes: ("update_files", plain_changes),
    update_feed.stream_search_alerts: ("update_files", plain_alerts),
    update_feed.stream_daily_update_counts: ("update_files", plain_daily_counts),
    trial_history.stream_trial_status_changes: ("trial_pages", plain_history),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_single_batch_matches_reference(spark, warehouse, make_warehouse, stream):
    expected = STREAMS[stream][1](warehouse, make_warehouse)
    assert expected
    assert_same_rows(stream(spark, warehouse.dir), expected)


@pytest.mark.parametrize("stream", STREAMS)
def test_recovers_from_crash_after_write_with_out_of_order_batches(
    spark, odd, make_warehouse, tmp_path, monkeypatch, stream
):
    table, reference_fn = STREAMS[stream]
    output_dir = str(tmp_path / "out")
    original_move = filesystem.move
    odd.write_part(
        "search_terms", odd.rows("search_terms"), tmp_path / "search_terms.parquet"
    )

    def move_and_crash(*args):
        original_move(*args)
        raise OSError("made-up crash")

    for batch_no, rows in enumerate(reversed(split_into_batches(odd.rows(table), 3))):
        odd.write_part(
            table, rows, tmp_path / f"{table}.parquet" / f"{batch_no}.parquet"
        )
        if batch_no < 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(filesystem, "move", move_and_crash)
                stream(spark, str(tmp_path), output_dir)
        result_df = stream(spark, str(tmp_path), output_dir)
    assert_same_rows(result_df, reference_fn(odd, make_warehouse))

    written_files = set((tmp_path / "out").rglob("*.parquet"))
    stream(spark, str(tmp_path), output_dir)
    assert set((tmp_path / "out").rglob("*.parquet")) == written_files


@pytest.mark.parametrize("stream", STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, odd, make_warehouse, tmp_path, stream
):
    stream(spark, odd.dir, str(tmp_path))
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert_same_rows(
        stream(spark, odd.dir, str(tmp_path)), STREAMS[stream][1](odd, make_warehouse)
    )


def test_ingests_raw_baseline_files_in_micro_batches(
    spark, odd, make_warehouse, tmp_path
):
    files = odd.rows("baseline_files")
    config = RunConfig(
        write_delivery_files(files, tmp_path / "in"), str(tmp_path / "out")
    )
    result_df = base_table.follow_baseline(
        spark, config, TriggerConfig(files_per_batch=5)
    )
    assert_same_rows(result_df, plain_base_table(odd, make_warehouse))
    assert len(list((tmp_path / "out" / "rejects").iterdir())) == 3
    malformed_count = sum(
        plain_xml.parse_elements(file["content"]).count(None) for file in files
    )
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == malformed_count


def test_late_raw_update_file_with_old_mtime_is_not_dropped(spark, odd, tmp_path):
    late_file, *other_files = plain_xml.deduplicate_files(odd.rows("update_files"))
    input_dir = write_delivery_files(other_files, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    update_feed.follow_changes(
        spark, input_dir, output_dir, TriggerConfig(files_per_batch=5)
    )
    os.utime(
        f"{write_delivery_files([late_file], tmp_path / 'in')}/{late_file['file_name']}",
        (1000, 1000),
    )
    assert_same_rows(
        update_feed.follow_changes(spark, input_dir, output_dir),
        plain_changes(odd, None),
    )
    assert len(list((tmp_path / "out" / "rejects").iterdir())) == 4


def test_history_updates_incrementally_when_pages_arrive_in_order(
    spark, odd, as_if_large, tmp_path
):
    sorted_pages = sorted(odd.rows("trial_pages"), key=lambda page: page["fetched_at"])
    for batch_no, pages in enumerate(split_into_batches(sorted_pages, 3)):
        odd.write_part(
            "trial_pages",
            pages,
            tmp_path / "trial_pages.parquet" / f"{batch_no}.parquet",
        )
        history_df = trial_history.stream_trial_status_changes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(history_df, odd.query(trial_history_sql.STATUS_CHANGES))


def test_empty_input_dir_produces_empty_table(spark, tmp_path):
    input_dir = write_delivery_files([], tmp_path / "in")
    assert (
        base_table.follow_baseline(
            spark, RunConfig(input_dir, str(tmp_path / "rows"))
        ).count()
        == 0
    )
    assert (
        update_feed.follow_changes(spark, input_dir, str(tmp_path / "changes")).count()
        == 0
    )
