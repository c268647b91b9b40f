"""Tests for scratch storage, atomic writes and upsert tables."""

import functools

import pytest

from citeflow import filesystem, scratch
from citeflow.operators.grouping import latest_per_key
from citeflow.sinks.keyed_table import KeyedTable
from citeflow.sinks.publish import publishing
from citeflow.sinks.ranged_table import RangedTable
from citeflow.sinks.single_file import write_single_file
from tests.support.warehouse import assert_same_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = filesystem.qualify_path(spark, scratch.get_checkpoint_dir(spark))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        filesystem.qualify_path(spark, file).startswith(f"{checkpoint_dir}/")
        for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(filesystem.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(RuntimeError), publishing(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise RuntimeError("made-up failure")
    assert not list(tmp_path.iterdir())


@pytest.fixture
def file_systems(spark):
    """Yield a function that sets Hadoop filesystem options for the duration of one test."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    overrides = {}

    def apply_settings(settings):
        overrides.update(settings)
        for key, value in settings.items():
            hadoop_conf.set(key, value)

    yield apply_settings
    for key in overrides:
        hadoop_conf.unset(key)


def test_single_file_write_fails_fast_on_unsupported_filesystem(
    spark, tmp_path, file_systems
):
    file_systems({"fs.viewfs.mounttable.store.link./out": tmp_path.as_uri()})
    with pytest.raises(ValueError, match="cannot join"):
        write_single_file(
            spark.range(3).selectExpr("string(id)"), "viewfs://store/out/all.txt"
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("can_join", [False, True])
def test_single_file_write_concatenates_part_files(
    spark, tmp_path, file_systems, can_join
):
    if can_join:
        file_systems(
            {
                "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true",
            }
        )
    assert filesystem.supports_concat(spark, str(tmp_path)) == can_join
    lines_df = spark.range(500, numPartitions=5).selectExpr("concat('é', id)")
    write_single_file(lines_df, f"{tmp_path}/a b.txt", "top\n", "end")
    header, *lines, footer = (
        (tmp_path / "a b.txt").read_text(encoding="utf-8").split("\n")
    )
    assert (header, footer) == ("top", "end")
    assert sorted(lines) == sorted(f"é{number}" for number in range(500))


def test_keyed_table_keeps_latest_row_across_compaction(spark, tmp_path):
    schema = "key int, edition int"
    keep_latest = functools.partial(latest_per_key, keys=["key"], order=["edition"])
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], keep_latest, merges_per_snapshot=2
    )
    assert not table.exists()
    expected = {}
    for batch in ({1: 5, 2: 1}, {2: 3}, {1: 2, 3: 1}, {2: 3}, {}):
        table.merge(spark.createDataFrame(list(batch.items()), schema))
        expected |= {
            key: max(version, expected.get(key, 0)) for key, version in batch.items()
        }
        assert_same_rows(table.read(), expected.items())
    superseded_dirs = table.superseded_folders()
    assert superseded_dirs
    assert not any(
        directory in file
        for directory in superseded_dirs
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_ranged_table_rewrites_only_affected_partitions_and_never_shuffles_base_rows(
    spark, tmp_path, request, stored_plans, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    schema = "key long, edition int, is_deleted boolean, bulk string"
    initial_rows = [(key, 1, False, "old") for key in range(-10, 30)] + [
        (25, -version, False, "older") for version in range(200)
    ]
    table = RangedTable.create(
        spark.createDataFrame(initial_rows, schema),
        str(tmp_path / "t"),
        ["key"],
        ["edition"],
        10,
    )
    expected = {key: (key, 1, "old") for key in range(-10, 30) if key != 12} | {
        11: (11, 3, "new"),
        45: (45, 1, "new"),
    }
    for batch in (
        [(11, 3, False, "new"), (12, 2, True, None), (45, 1, False, "new")],
        [(11, 2, False, "late"), (12, 1, False, "late")],
    ):
        table.merge(spark.createDataFrame(batch, schema))
        assert_same_rows(table.read(), expected.values())
    table.read().write.format("noop").mode("overwrite").save()
    plan_above_base_scan = stored_plans[-1].partition("FileScan")[0]
    assert "Exchange" not in plan_above_base_scan
    table.compact()
    assert_same_rows(RangedTable.open(spark, table.path).read(), expected.values())
    rewritten_partitions = {
        directory.name
        for directory in (tmp_path / "t").glob("*[2-9]-ranges/key_range=*")
    }
    assert rewritten_partitions == {"key_range=1", "key_range=4"}
