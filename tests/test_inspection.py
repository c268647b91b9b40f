"""Tests for delivery validation and schema inference, using the standard library's XML parser as a reference."""

import gzip
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from citeflow.plans import inspection
from citeflow.sources import structure, xml
from citeflow.sources.schemas import load_schema
from tests.support import plain_xml
from tests.support.plain import expected_author_rows
from tests.support.plain_xml import parse_integer, text_value
from tests.support.warehouse import assert_same_rows, write_delivery_files, collect_rows

DATE_PARTS = (
    "Article/Journal/JournalIssue/PubDate/Year",
    "Article/Journal/JournalIssue/PubDate/Day",
    "Article/ArticleDate/Year",
    "Article/ArticleDate/Month",
    "Article/ArticleDate/Day",
)


def get_direct_text(element):
    return "".join([element.text or "", *(child.tail or "" for child in element)])


def occurrences(element, prefix=""):
    """Recursively yield ``(path, same-name count within the parent, text)`` for each attribute and child element."""
    for name, value in element.items():
        yield f"{prefix}_{name}", 1, text_value(value)
    for child in element:
        yield prefix + child.tag, len(element.findall(child.tag)), text_value(
            get_direct_text(child)
        )
        yield from occurrences(child, f"{prefix}{child.tag}.")


def infer_reference_schema(files):
    max_occurs = Counter()
    value_types = defaultdict(set)
    for record in (
        record
        for file in files
        for record in plain_xml.parse_valid_elements(file["content"])
    ):
        for path, count, text in occurrences(record):
            max_occurs[path] = max(max_occurs[path], count)
            if text:
                value_types[path].add(
                    "string" if parse_integer(text) is None else "long"
                )
    return max_occurs, value_types


def expected_reasons(record):
    if record is None:
        return ["unreadable"]
    date_texts = [text_value(record.findtext(path)) for path in DATE_PARTS]
    error_flags = {
        "no_pmid": parse_integer(record.findtext("PMID")) is None,
        "bad_date": any(text and parse_integer(text) is None for text in date_texts),
    }
    return [reason for reason in error_flags if error_flags[reason]]


@pytest.mark.parametrize("is_packed", [True, False])
def test_validation_counts_and_saves_invalid_records(
    spark, warehouse, tmp_path, is_packed
):
    files = warehouse.rows("baseline_files")
    errors_path = str(tmp_path / "faults")
    expected_report, expected_errors = [], []
    for file in files:
        reasons_per_record = [
            expected_reasons(record)
            for record in plain_xml.parse_elements(file["content"])
        ]
        counts = [
            sum(reason in reasons for reasons in reasons_per_record)
            for reason in ("unreadable", "no_pmid", "bad_date")
        ]
        is_complete = (file["content"] or "").rstrip().endswith("</MedlineCitationSet>")
        expected_report.append(
            (file["file_no"], len(reasons_per_record), *counts, is_complete)
        )
        expected_errors += [
            (file["file_name"], len(reasons))
            for reasons in reasons_per_record
            if reasons
        ]
    if is_packed:
        report = inspection.validate_xml_files(spark, warehouse.dir, errors_path)
    else:
        report = inspection.validate_delivery(
            spark, write_delivery_files(files, tmp_path / "in"), errors_path
        ).drop("file_name")
    assert_same_rows(report, expected_report)
    assert_same_rows(
        spark.read.parquet(errors_path).selectExpr("file_name", "size(reasons)"),
        expected_errors,
    )


def test_validation_handles_truncated_gzip_file(spark, odd, tmp_path):
    compressed = gzip.compress(odd.rows("baseline_files")[0]["content"].encode())
    (tmp_path / "base1.xml.gz").write_bytes(compressed[: len(compressed) // 2])
    [report] = collect_rows(
        inspection.validate_delivery(
            spark, str(tmp_path / "base1.xml.gz"), str(tmp_path / "faults")
        )
    )
    assert report["records"] > 0
    assert not report["is_complete"]


def test_year_ranges(spark, warehouse, make_warehouse):
    files = warehouse.rows("baseline_files")
    years_by_file = defaultdict(list)
    for row in expected_author_rows(make_warehouse, files):
        years_by_file[row["file_no"]].append(row["year"])
    expected = []
    for file_no in (file["file_no"] for file in files):
        non_null_years = [year for year in years_by_file[file_no] if year is not None]
        expected.append(
            (
                file_no,
                len(years_by_file[file_no]),
                min(non_null_years, default=None),
                max(non_null_years, default=None),
            )
        )
    assert_same_rows(inspection.file_year_ranges(spark, warehouse.dir), expected)


def test_inferred_schema_is_saved_and_usable_for_reading(spark, warehouse, tmp_path):
    files = warehouse.rows("baseline_files")
    schema_dir = tmp_path / "schema"
    max_occurs, value_types = infer_reference_schema(files)
    expected = [
        (path, count > 1, max(value_types[path], default=None))
        for path, count in max_occurs.items()
    ]
    assert_same_rows(
        inspection.infer_xml_schema(spark, warehouse.dir, str(schema_dir)), expected
    )
    assert (schema_dir / "schema.txt").read_text() == load_schema(
        spark, f"{schema_dir}/schema.json"
    ).treeString()
    records = xml.read_xml(
        spark,
        warehouse.path("baseline_files"),
        f"{schema_dir}/schema.json",
        xml.RECORD_TAG,
    )
    titles = [
        (plain_xml.get_nested_value(record, "article.articletitle"),)
        for file in files
        for record in plain_xml.parse_records(file)
    ]
    assert_same_rows(records.select("Article.ArticleTitle"), titles)


def test_schema_inference_handles_cdata_character_references_and_nesting(
    spark, make_warehouse, tmp_path
):
    # Synthetic record.
    content = """<MedlineCitation a="1>2" b = '3' c=""><A>1<!-- <B> -->2</A><B><![CDATA[<C>]]></B><C><![CDATA[ 7]]></C>
        <D>&#49;&#x32;&#10;</D><E x="/>"/>junk<F><F><F>x</F><F/></F></F><G>x <i>1</i> y</G><H>1 > 0</H><I>1<j/>2</I>
        <K y=">5">5</K><L>99999999999999999999</L><M><?pi <N>?></M></MedlineCitation>"""
    files = [{"file_no": 1, "file_name": "base1.xml", "content": content}]
    max_occurs, value_types = infer_reference_schema(files)
    inferred = inspection.infer_xml_schema(
        spark, make_warehouse(baseline_files=files).dir, str(tmp_path / "out")
    )
    assert_same_rows(
        inferred,
        [
            (path, count > 1, max(value_types[path], default=None))
            for path, count in max_occurs.items()
        ],
    )
    assert (
        load_schema(spark, f"{tmp_path}/out/schema.json")["G"].dataType.simpleString()
        == "string"
    )


def test_sampled_schema_has_common_paths_and_is_subset_of_full_schema(spark, warehouse):
    max_occurs, value_types = infer_reference_schema(warehouse.rows("baseline_files"))
    inferred = {
        row["path"]: row
        for row in collect_rows(
            inspection.infer_schema_from_sample(spark, warehouse.dir)
        )
    }
    assert (
        {"PMID._Version", "Article.ArticleTitle"} <= inferred.keys() < max_occurs.keys()
    )
    assert inferred["Article.AuthorList.Author"]["is_list"]
    for path, row in inferred.items():
        assert max_occurs[path] > 1 or not row["is_list"]
        assert row["value_type"] in {*value_types[path], None}


def test_rejects_invalid_sampling_ratio(spark, odd):
    with pytest.raises(ValueError, match="sampling_ratio"):
        inspection.infer_schema_from_sample(spark, odd.dir, sampling_ratio=0)


def test_schema_drift(spark, warehouse):
    record_counts = Counter()
    max_occurs_by_path = defaultdict(Counter)
    for file in warehouse.rows("baseline_files"):
        for record in plain_xml.parse_valid_elements(file["content"]):
            path_counts = [
                (path, count)
                for path, count, _ in occurrences(record)
                if "_" not in path
            ]
            record_counts.update({path for path, _ in path_counts})
            for path, count in path_counts:
                max_occurs_by_path[path] |= Counter({file["file_no"]: count})
    expected = []
    for path, max_by_file in max_occurs_by_path.items():
        list_file_count = sum(count > 1 for count in max_by_file.values())
        expected.append(
            (
                path,
                record_counts[path],
                len(max_by_file),
                list_file_count,
                max(max_by_file.values()),
                0 < list_file_count < len(max_by_file),
            )
        )
    assert_same_rows(inspection.schema_drift(spark, warehouse.dir), expected)


def test_path_profiling_memory_does_not_grow_with_batch_size():
    def measure_peak_bytes(num_records):
        skeleton = f"<R>{'<A>x</A>' * 1000}</R>"
        batch = pa.RecordBatch.from_pylist(
            [{"file_no": 1, "file_name": "a.xml", "skeleton": skeleton}] * num_records
        )
        tracemalloc.start()
        try:
            path_stats = pa.Table.from_batches(structure._profile_batches([batch]))
            assert sum(path_stats["occurrences"].to_pylist()) == 1000 * num_records
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_bytes(100) > measure_peak_bytes(1000)
