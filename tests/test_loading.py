"""Tests for XML loading, using the standard library's parser as a reference."""

import datetime
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from citeflow.config import RunConfig
from citeflow.plans import inspection, loading, search
from citeflow.plans.common_sql import RECORDS
from citeflow.plans.records import normalize_citations
from citeflow.sinks import publish
from citeflow.sources import xml
from citeflow.sources.delivery import scan_delivery
from citeflow.sources.schemas import load_schema
from tests.support import plain_xml
from tests.support.plain import expected_author_rows, fold, drop_columns
from tests.support.plain_xml import (
    get_nested_value,
    collect_nested_values,
    parse_integer,
    text_value,
)
from tests.support.warehouse import assert_same_rows, write_delivery_files, collect_rows

# Synthetic record.
THREE_AUTHORS = """<?xml version="1.0"?>
<!DOCTYPE MedlineCitationSet SYSTEM "https://dtd.example/set.dtd">
<MedlineCitationSet>
<MedlineCitation Status="Indexed">
  <PMID Version="1">4711</PMID>
  <Article>
    <Journal>
      <ISSN IssnType="Print">1234-5678</ISSN>
      <JournalIssue><PubDate><Year>1997</Year><Month>Apr</Month></PubDate></JournalIssue>
      <Title>Journal of examples</Title>
    </Journal>
    <ArticleTitle>CO<sub>2</sub> &amp; <i>E. <b>coli</b></i> in ponds.</ArticleTitle>
    <AuthorList>
      <Author><LastName>Ash</LastName><ForeName>Ann B</ForeName><Initials>AB</Initials>
        <AffiliationInfo><Affiliation>Arden College, Arden</Affiliation></AffiliationInfo>
        <AffiliationInfo><Affiliation>Birch Hospital</Affiliation></AffiliationInfo></Author>
      <Author><LastName>Bo</LastName><Suffix>Jr</Suffix><Identifier Source="ID">0-1</Identifier></Author>
      <Author><CollectiveName>Pond Group</CollectiveName></Author>
    </AuthorList>
  </Article>
  <MedlineJournalInfo><Country>PERU</Country></MedlineJournalInfo>
  <MeshHeadingList>
    <MeshHeading><DescriptorName UI="D1">Ponds</DescriptorName></MeshHeading>
    <MeshHeading><DescriptorName UI="D2">Gases</DescriptorName></MeshHeading>
  </MeshHeadingList>
</MedlineCitation>
</MedlineCitationSet>"""


@pytest.fixture
def files(warehouse):
    return warehouse.rows("baseline_files")


@pytest.fixture
def records(files):
    return [record for file in files for record in plain_xml.parse_records(file)]


@pytest.fixture
def author_rows(make_warehouse, files):
    return drop_columns(expected_author_rows(make_warehouse, files), "file_no")


@pytest.fixture
def one_record(tmp_path):
    return write_delivery_files(
        [{"file_name": "base1.xml", "content": THREE_AUTHORS}], tmp_path / "in"
    )


def test_loads_one_row_per_author(spark, one_record):
    title = "CO2 & E. coli in ponds."
    common_fields = (
        "1997",
        "4711_1",
        "Print_1234-5678",
        title,
        "Journal of examples",
        "1997-04-01",
        "PERU",
    )
    assert_same_rows(
        loading.load_author_rows(spark, f"{one_record}/base1.xml"),
        [
            (
                *common_fields,
                "D1|D2",
                None,
                "Arden College, Arden|Birch Hospital",
                None,
                "Ash",
                "Ann B",
                None,
                "AB",
            ),
            (*common_fields, "D1|D2", None, None, "ID_0-1", "Bo", None, "Jr", None),
            (*common_fields, "D1|D2", None, None, None, None, None, None, None),
        ],
    )


def test_loads_packed_delivery(spark, warehouse, author_rows):
    assert_same_rows(
        loading.load_author_rows(spark, warehouse.path("baseline_files")), author_rows
    )


def test_loads_plain_and_gzip_files_and_writes_rejects(
    spark, files, author_rows, tmp_path
):
    rejects_path = str(tmp_path / "rejects")
    assert_same_rows(
        loading.load_author_rows(
            spark, write_delivery_files(files, tmp_path / "in box"), rejects_path
        ),
        author_rows,
    )
    parsed = [
        (file["file_name"], record)
        for file in files
        for record in plain_xml.parse_elements(file["content"])
    ]
    expected_rejects = [(name,) for name, record in parsed if record is None]
    assert expected_rejects
    assert_same_rows(
        spark.read.parquet(rejects_path).select("file_name"), expected_rejects
    )


def test_glob_reads_only_matching_files(spark, odd, make_warehouse, tmp_path):
    files = odd.rows("baseline_files")
    expected = expected_author_rows(
        make_warehouse, [file for file in files if file["file_no"] in (2, 3)]
    )
    loaded_df = loading.load_author_rows(
        spark, f"{write_delivery_files(files, tmp_path)}/base000[23]*"
    )
    assert_same_rows(loaded_df, drop_columns(expected, "file_no"))


def test_missing_end_tag_does_not_drop_next_record(spark, tmp_path):
    # The first record is intentionally malformed.
    content = THREE_AUTHORS.replace(
        "<MedlineCitation ", "<MedlineCitation><PMID>1</PMID><MedlineCitation "
    )
    loaded_df = loading.load_author_rows(
        spark,
        write_delivery_files(
            [{"file_name": "base1.xml", "content": content}], tmp_path
        ),
    )
    assert_same_rows(loaded_df.select("pmid"), [("4711_1",)] * 3)


@pytest.mark.parametrize("is_packed", [True, False])
def test_inline_markup_does_not_drop_text_or_records(
    spark, make_warehouse, tmp_path, is_packed
):
    # Synthetic values, plus a record with an intentionally unclosed CDATA section.
    cases = {
        "a <sc>b</sc> c": "a b c",
        "a<br/> c": "a c",
        "a <?pi x?>c": "a c",
        "a <i/>c": "a c",
        "<x y='>'>a</x>": "a",
        "a <Year>1</Year> <Keyword>b</Keyword> c": "a 1 b c",
        "a <![CDATA[<MedlineCitation> <MedlineCitation x>]]> c": "a <MedlineCitation> <MedlineCitation x> c",
        "a<!-- <MedlineCitation Owner='x'> --> c": "a c",
    }
    records = [
        f"<MedlineCitation><Article><ArticleTitle>{text}</ArticleTitle><AuthorList><Author/></AuthorList></Article>"
        f'<KeywordList><Keyword MajorTopicYN="N">{text}</Keyword></KeywordList></MedlineCitation>'
        for text in cases
    ]
    content = "".join([*records[:-1], "<MedlineCitation><![CDATA[ ", records[-1]])
    files = [{"file_no": 1, "file_name": "base1.xml", "content": content}]
    path = (
        make_warehouse(baseline_files=files).path("baseline_files")
        if is_packed
        else write_delivery_files(files, tmp_path / "in")
    )
    loaded_df = loading.load_author_rows(spark, path).select(
        "article_title", "keywords"
    )
    assert_same_rows(loaded_df, [(value, value) for value in cases.values()])
    report_df = inspection.validate_delivery(spark, path, str(tmp_path / "faults"))
    assert_same_rows(report_df.select("records", "unreadable"), [(len(cases) + 1, 1)])


def test_inferred_schema_loads_same_rows_as_bundled_schema(
    spark, warehouse, author_rows, tmp_path
):
    assert_same_rows(
        loading.infer_prune_and_load(spark, warehouse.dir, str(tmp_path)), author_rows
    )
    assert "GrantList" not in (tmp_path / "schema" / "author_rows.json").read_text()
    full_schema_df = loading.load_author_rows(
        spark,
        warehouse.path("baseline_files"),
        schema_file=f"{tmp_path}/schema/schema.json",
    )
    assert_same_rows(full_schema_df, author_rows)


@pytest.mark.parametrize(
    "article",
    [
        "<ArticleTitle>007</ArticleTitle><AuthorList><Author><Identifier>01</Identifier></Author></AuthorList>",
        "<ArticleDate><Year>19xx</Year><Day>05</Day></ArticleDate><AuthorList><Author/></AuthorList>",
        "<AuthorList><Author><CollectiveName>G</CollectiveName></Author></AuthorList>",
    ],
)
def test_inferred_structure_and_types_do_not_change_rows(
    spark, make_warehouse, tmp_path, monkeypatch, article
):
    topics_xml = "<KeywordList><Keyword>1</Keyword></KeywordList><MeshHeadingList><MeshHeading/></MeshHeadingList>"
    content = f"<MedlineCitation><PMID>05</PMID><Article>{article}</Article>{topics_xml}</MedlineCitation>"
    files = [{"file_no": 1, "file_name": "base1.xml.gz", "content": content}]
    input_dir = write_delivery_files(files, tmp_path / "in")
    expected = drop_columns(expected_author_rows(make_warehouse, files), "file_no")
    for _ in range(2):
        assert_same_rows(
            loading.load_under_inferred_schema(
                spark, input_dir, str(tmp_path / "schema")
            ),
            expected,
        )
        monkeypatch.setattr(loading, "infer_schema", None)


def test_full_records_preserve_rare_fields(spark, warehouse, files, tmp_path):
    def join_values(values):
        return "|".join(filter(None, map(text_value, values))) or None

    def parse_revision_date(record):
        try:
            return datetime.date(
                *(
                    parse_integer(record.findtext(f"DateRevised/{part}"))
                    for part in ("Year", "Month", "Day")
                )
            )
        except (TypeError, ValueError):
            return None

    publication_type_path = "Article/PublicationTypeList/PublicationType"
    array_paths = "CitationSubset OtherID */GeneSymbol SpaceFlightMission Article/Language */Abstract/AbstractText".split()
    expected = [
        (
            file["file_no"],
            parse_integer(record.findtext("PMID")),
            parse_integer(
                join_values(child.get("Version") for child in record.findall("PMID"))
            ),
            text_value(record.get("Status")),
            join_values(child.get("PubModel") for child in record.findall("Article")),
            text_value(record.findtext("Article/Pagination/MedlinePgn")),
            parse_revision_date(record),
            parse_integer(record.findtext("NumberOfReferences")),
            join_values(child.text for child in record.findall(publication_type_path)),
            join_values(
                child.get("UI") for child in record.findall(publication_type_path)
            ),
            *(
                join_values(child.text for child in record.findall(path))
                for path in array_paths
            ),
            len(record.findall("Article/AuthorList/Author")),
        )
        for file in files
        for record in plain_xml.parse_valid_elements(file["content"])
    ]
    for _ in range(2):
        assert_same_rows(
            loading.store_full_records(spark, warehouse.dir, str(tmp_path)), expected
        )
    [table_path] = tmp_path.glob("edition-*/citations.parquet")
    tag_names = {
        element.tag.lower()
        for file in files
        for record in plain_xml.parse_valid_elements(file["content"])
        for element in record.iter()
    }
    columns = set(
        re.findall(r"\w+", spark.read.parquet(str(table_path)).schema.simpleString())
    )
    assert (
        tag_names - columns == {"medlinecitation", "nlmuniqueid"}
        and "journal_id" in columns
    )


def test_full_delivery_preserves_repeated_elements_and_attributes_outside_schema(
    spark, tmp_path
):
    content = THREE_AUTHORS.replace("<Country>", '<Country Code="007">').replace(
        "</Title>", "</Title><Title>B</Title>"
    )
    content = content.replace("<ArticleTitle>", '<ArticleTitle Lang="en">').replace(
        "<Suffix>", '<Suffix Kind="age">'
    )
    write_delivery_files(
        [{"file_name": "base1.xml", "content": content}], tmp_path / "in"
    )
    assert (
        loading.store_full_delivery(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).count()
        == 1
    )
    [table_path] = tmp_path.glob("out/edition-*/citations.parquet")
    [record] = spark.read.parquet(str(table_path)).collect()
    raw_fields = record["as_delivered"].asDict(recursive=True)
    assert raw_fields["medlinejournalinfo"] == {
        "country": {"_code": "007", "_value": "PERU"}
    }
    assert raw_fields["article"]["journal"] == {"title": ["Journal of examples", "B"]}
    assert raw_fields["article"]["articletitle"] == {
        "_lang": "en",
        "_value": "CO2 & E. coli in ponds.",
    }
    suffixes = [
        author["suffix"] for author in raw_fields["article"]["authorlist"]["author"]
    ]
    assert suffixes == [None, {"_kind": "age", "_value": "Jr"}, None]
    assert record["medlinejournalinfo"]["country"] == "PERU"
    assert normalize_citations(spark, str(table_path.parent)).count() == 3


def test_base_table_filters_by_start_year(spark, warehouse, author_rows):
    expected = [row for row in author_rows if (row["year"] or "") >= "2000"]
    assert_same_rows(loading.build_base_table(spark, warehouse.dir), expected)


def test_base_table_is_reused_until_input_or_config_changes(
    spark, one_record, tmp_path
):
    def build_table(start_year):
        config_path = tmp_path / f"{start_year}.toml"
        config_path.write_text(
            f'xml_path = "{one_record}"\noutput_dir = "{tmp_path}/out"\nstart_year = {start_year}'
        )
        df = loading.build_configured_table(spark, str(config_path))
        return df.count(), set(df.inputFiles())

    first_run = build_table(1990)
    assert first_run[0] == 3
    assert build_table(1990) == first_run
    assert build_table(2000)[0] == 0
    write_delivery_files(
        [{"file_name": "base2.xml.gz", "content": THREE_AUTHORS}], Path(one_record)
    )
    assert build_table(1990)[0] == 6


def test_interrupted_run_leaves_no_partial_output(
    spark, one_record, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    config = RunConfig(one_record, str(tmp_path / "out"), 1990)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publish, "set_aside", raise_interrupt)
        loading.run_base_table(spark, config)
    assert not list((tmp_path / "out").iterdir())
    assert loading.run_base_table(spark, config).count() == 3


def test_start_year_must_have_four_digits():
    with pytest.raises(ValueError, match="four digits"):
        RunConfig("in", "out", 99)


def test_nested_corpus_overview(spark, files, records, make_warehouse, tmp_path):
    expected = [
        (
            *(
                record[name]
                for name in ("file_no", "pmid", "version", "journal_id", "year")
            ),
            get_nested_value(record, "article.articletitle"),
            len(collect_nested_values(record, "article.authorlist.author")),
            len(collect_nested_values(record, "meshheadinglist.meshheading")),
            len(collect_nested_values(record, "keywordlist.keyword")),
        )
        for record in make_warehouse(citations=records).query(f"FROM {RECORDS}")
    ]
    input_dir = write_delivery_files(files, tmp_path / "in")
    for _ in range(2):
        assert_same_rows(
            loading.store_nested_corpus(spark, input_dir, str(tmp_path / "out")),
            expected,
        )


def test_nested_corpus_stores_full_records_in_load_order(
    spark, odd, make_warehouse, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    files = odd.rows("baseline_files")
    corpus_dir = loading.ensure_nested_corpus(
        spark, write_delivery_files(files, tmp_path / "in"), str(tmp_path / "out")
    )
    stored_rows = collect_rows(
        spark.read.parquet(f"{corpus_dir}/citations.parquet").orderBy("record_id")
    )
    assert len({row["record_id"] for row in stored_rows}) == len(stored_rows)
    assert drop_columns(stored_rows, "record_id") == [
        record for file in files for record in plain_xml.parse_records(file)
    ]
    author_rows = drop_columns(expected_author_rows(make_warehouse, files), "file_no")
    assert_same_rows(normalize_citations(spark, corpus_dir), author_rows)


def test_pruned_schema_reads_same_values_as_full_schema(
    spark, warehouse, records, tmp_path
):
    expected = [
        (
            record["pmid"],
            get_nested_value(record, "article.journal.title"),
            "|".join(collect_nested_values(record, "article.grantlist.grant.agency"))
            or None,
            "|".join(
                collect_nested_values(
                    record, "meshheadinglist.meshheading.qualifiername._ui"
                )
            )
            or None,
        )
        for record in records
    ]
    schema_file = str(tmp_path / "pruned.json")
    assert_same_rows(
        loading.read_with_pruned_schema(spark, warehouse.dir, schema_file), expected
    )
    assert load_schema(spark, schema_file).names == [
        "PMID",
        "Article",
        "MeshHeadingList",
    ]


def test_merged_file_preserves_records_across_input_splits(
    spark, warehouse, records, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "30011"})
    expected = [
        (
            row["pmid"],
            row["version"],
            get_nested_value(row, "article.articletitle"),
            len(collect_nested_values(row, "article.authorlist.author")),
        )
        for row in records
    ]
    merged_path = str(tmp_path / "all.xml")
    assert_same_rows(
        loading.read_merged_file(spark, warehouse.dir, merged_path), expected
    )
    assert (
        xml.read_record_texts(spark, merged_path)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 10
    )


def test_drug_search_over_baseline_files(spark, warehouse, files, make_warehouse):
    terms = {
        fold(row["term"])
        for row in warehouse.rows("search_terms")
        if row["list_name"] == "drug"
    } - {None}

    def has_term(record):
        return terms & set(
            map(
                fold,
                collect_nested_values(
                    record, "meshheadinglist.meshheading.descriptorname._value"
                ),
            )
        )

    rows = expected_author_rows(make_warehouse, files, has_term)
    expected = drop_columns(
        [row for row in rows if row["year"] in ("2013", "2014", "2015")], "file_no"
    )
    assert expected
    assert_same_rows(search.drug_search_dataset(spark, warehouse.dir), expected)


def test_search_delivery_filters_by_date_and_logs_match_count(
    spark, one_record, caplog
):
    caplog.set_level("INFO", "citeflow")
    terms = [" PONDS", "ponds", "Gases"]
    assert (
        search.search_delivery(spark, one_record, "1997/04/01", "1997", terms).count()
        == 3
    )
    assert "1 records match" in caplog.text
    assert (
        search.search_delivery(spark, one_record, "1997/04/02", "1997", terms).count()
        == 0
    )


@pytest.mark.parametrize(
    ("start", "terms"),
    [("1997", []), ("1997", [" "]), ("1997/02/30", ["a"]), ("97", ["a"])],
)
def test_search_rejects_empty_terms_and_invalid_date_bounds(
    spark, one_record, start, terms
):
    with pytest.raises(ValueError, match="at least one term|date bound"):
        search.search_delivery(spark, one_record, start, "1998", terms)


def test_standalone_files_are_read_in_small_arrow_batches(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    content = f"<MedlineCitation>{'x' * 10_000}</MedlineCitation>" * 2000
    chunks_df = scan_delivery(
        spark.read,
        write_delivery_files([{"file_name": "a.xml.gz", "content": content}], tmp_path),
        xml.RECORD_TAG,
    )
    max_bytes, total_bytes = (
        chunks_df.mapInArrow(get_batch_sizes, "bytes bigint")
        .agg(F.max("bytes"), F.sum("bytes"))
        .first()
    )
    assert max_bytes < 5_000_000 < len(content) < total_bytes
