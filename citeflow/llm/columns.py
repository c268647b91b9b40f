"""Helpers for adding result columns to a DataFrame regardless of its other columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    translate,
    unhex,
)

from citeflow.functions.text import ColumnOrName, as_column
from citeflow.operators.joins import unique_column_name, lookup_join


def to_valid_utf8(column: ColumnOrName) -> Column:
    """Cast a column to a string that is safe for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_hash(text: Column) -> Column:
    """Hash a text to a 16-byte join key to avoid shuffling the text itself."""
    return unhex(substring(sha2(text, 256), 1, 32))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a materialized ``lookup_df``, matching ``key`` against its first column, which must be unique.

    Returns the joined DataFrame and the name of the added column, which holds the remaining lookup columns as a struct,
    or null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    packed_df = lookup_df.select(
        col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(match_col),
    )
    return (
        lookup_join(df.withColumn(key_col, key), packed_df, [key_col], "left").drop(
            key_col
        ),
        match_col,
    )
