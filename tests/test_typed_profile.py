"""Tests for type-aware column profiling against a pure-Python reference implementation."""

import datetime
import decimal
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeflow.plans import quality
from tests.support.warehouse import assert_same_rows, collect_rows

TYPE_PREDICATES = {
    "number": pa.types.is_integer,
    "time": pa.types.is_timestamp,
    "boolean": pa.types.is_boolean,
}


def iter_leaf_columns(path, data_type, values):
    if pa.types.is_list(data_type):
        yield from iter_leaf_columns(
            path,
            data_type.value_type,
            [element for value in values for element in value or ()],
        )
    elif pa.types.is_struct(data_type):
        for field in data_type:
            yield from iter_leaf_columns(
                f"{path}.{field.name}",
                field.type,
                [value and value[field.name] for value in values],
            )
    else:
        yield path[1:], next(
            (
                kind
                for kind, predicate in TYPE_PREDICATES.items()
                if predicate(data_type)
            ),
            "text",
        ), values


def compute_stats(kind, values):
    numbers, timestamps, strings, booleans = (
        values * (kind == candidate)
        for candidate in ("number", "time", "text", "boolean")
    )
    numbers, lengths = list(map(float, numbers)), list(map(len, strings))
    return (
        *(agg_fn(numbers, default=None) for agg_fn in (min, max)),
        statistics.mean(numbers) if numbers else None,
        statistics.stdev(numbers) if len(numbers) > 1 else None,
        *(
            agg_fn(series, default=None)
            for series in (timestamps, lengths)
            for agg_fn in (min, max)
        ),
        sum(booleans) if booleans else None,
    )


def test_profiles_every_leaf_column_by_type(spark, warehouse):
    expected, distinct_counts = [], {}
    for table in ("citations", "trial_pages", "drugs"):
        for name, kind, values in iter_leaf_columns(
            "", pa.struct(pq.read_schema(warehouse.path(table))), warehouse.rows(table)
        ):
            non_nulls = [value for value in values if value is not None]
            expected.append(
                (
                    table,
                    name,
                    kind,
                    len(non_nulls),
                    len(values) - len(non_nulls),
                    *compute_stats(kind, non_nulls),
                )
            )
            distinct_counts[table, name] = len(set(non_nulls))
    profile_df = quality.profile_typed_tables(spark, warehouse.dir)
    assert_same_rows(profile_df.drop("approx_distinct"), expected)
    estimates = {
        (row["table_name"], row["column_name"]): row["approx_distinct"]
        for row in collect_rows(profile_df)
    }
    assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_profiles_selected_columns_of_arbitrary_table(spark, tmp_path):
    columns = {
        "price": [decimal.Decimal("9.5"), decimal.Decimal("10.0")],
        "day": [datetime.date(2018, 1, 2), None],
        "written": ["2018-02-30", "2018-02-03"],
        "sizes": pa.array([[("a", 1)], None], pa.map_(pa.string(), pa.int8())),
        "other": [1, 2],
    }
    pq.write_table(pa.table(columns), tmp_path / "any.parquet")
    profile_df = quality.profile_typed_table(
        spark, f"{tmp_path}/any.parquet", "price,day,written,sizes", "written"
    )
    assert_same_rows(
        profile_df.selectExpr(
            "column_name", "kind", "null_count", "max_number", "day(max_time)"
        ),
        [
            ("price", "number", 0, 10.0, None),
            ("day", "time", 1, None, 2),
            ("written", "time", 1, None, 3),
            ("sizes.key", "text", 0, None, None),
            ("sizes.value", "number", 0, 1.0, None),
        ],
    )
