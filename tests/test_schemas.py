"""Tests for saving and pruning schemas, and for reading arbitrary XML with a given schema."""

import pytest
from pyspark.sql.types import StructType

from citeflow.sources import schemas, xml
from tests.support.plain_xml import RECORD_SCHEMA
from tests.support.warehouse import assert_same_rows, write_delivery_files


def test_prunes_fields_nested_in_arrays():
    pruned_schema = schemas.prune_schema(
        RECORD_SCHEMA, ["KeywordList.Keyword._VALUE", "PMID", "PMID._VALUE"]
    )
    assert pruned_schema.simpleString() == (
        "struct<PMID:struct<_VALUE:bigint,_Version:bigint>,"
        "KeywordList:array<struct<Keyword:array<struct<_VALUE:string>>>>>"
    )


@pytest.mark.parametrize(
    "paths", [["Article.Titel"], ["PMID._VALUE.Digits"], ["PMID", "PMID.Other"], []]
)
def test_pruning_rejects_unknown_paths_and_empty_path_list(paths):
    with pytest.raises(ValueError, match="path"):
        schemas.prune_schema(RECORD_SCHEMA, paths)


def test_saved_schema_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "schema.json")
    with pytest.raises(FileNotFoundError):
        schemas.load_schema(spark, path)
    schemas.save_schema(spark, RECORD_SCHEMA, path)
    assert schemas.load_schema(spark, path) == RECORD_SCHEMA
    with pytest.raises(FileExistsError):
        schemas.save_schema(spark, RECORD_SCHEMA, path)


def test_read_xml_supports_custom_row_tag_schema_and_post_processing(spark, tmp_path):
    # Synthetic catalogue with an invalid integer in the second book and an unescaped ampersand in the third.
    content = """<Books><Book Id="1"><Pages>10</Pages><Tag>a</Tag></Book><Bookmark>x</Bookmark>
        <Book Id="2"><Pages>many</Pages><Tag>b</Tag><Tag>c</Tag></Book><Book Id="3"><Tag>&</Tag></Book></Books>"""
    input_dir = write_delivery_files(
        [{"file_name": "books.xml.gz", "content": content}], tmp_path / "in"
    )
    schema_file = str(tmp_path / "book.json")
    schemas.save_schema(
        spark, StructType.fromDDL("_Id int, Pages int, Tag array<string>"), schema_file
    )
    books_df = xml.read_xml(
        spark,
        input_dir,
        schema_file,
        "Book",
        lambda df: df.select("_Id", "Pages", "Tag"),
    )
    assert_same_rows(books_df, [(1, 10, ["a"]), (2, None, ["b", "c"])])


def test_inline_markup_and_comments_do_not_drop_text(spark, tmp_path):
    # Synthetic notes; the last one has an intentionally unclosed tag.
    notes = {
        "a <i>b <sub>c</sub></i> d": "a b c d",
        "a<!-- <i> --> b": "a b",
        'x <mml:math xmlns:mml="m"><mml:mi>y</mml:mi><mml:none/></mml:math> z': "x y z",
        "<i>a</i> <![CDATA[<i>b</i>]]>": "a <i>b</i>",
        "<i>a</i> <i>b": None,
    }
    content = "".join(
        f'<Note><Text Kind="x">{text}</Text><b>field</b></Note>' for text in notes
    )
    input_dir = write_delivery_files(
        [{"file_name": "notes.xml", "content": content}], tmp_path / "in"
    )
    schema_file = f"{tmp_path}/n.json"
    schemas.save_schema(
        spark,
        StructType.fromDDL("Text struct<_Kind: string, _VALUE: string>, b string"),
        schema_file,
    )
    notes_df = xml.read_xml(spark, input_dir, schema_file, "Note").select(
        "Text._VALUE", "b"
    )
    assert_same_rows(
        notes_df, [(plain_text, "field") for plain_text in notes.values() if plain_text]
    )
