"""A test warehouse backed by a directory of Parquet tables, and order-insensitive row assertions."""

import datetime
import gzip
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "citations",
    "baseline_files",
    "update_files",
    "trial_pages",
    "id_requests",
    "heading_tree",
    "drugs",
    "search_terms",
    "saved_searches",
    "query_texts",
    "publisher_affiliations",
)


class Warehouse:
    def __init__(self, warehouse_dir: Path):
        self.dir = str(warehouse_dir)

    def path(self, table):
        return f"{self.dir}/{table}.parquet"

    def rows(self, table):
        return pq.read_table(self.path(table)).to_pylist()

    def with_rows(self, output_dir, rows_by_table):
        """Create a warehouse in ``output_dir`` with the same schemas and the given rows."""
        for table in TABLES:
            self.write_part(
                table, rows_by_table.get(table, []), output_dir / f"{table}.parquet"
            )
        return Warehouse(output_dir)

    def write_part(self, table, rows, output_path):
        output_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(self.path(table))), output_path
        )

    def query(self, sql):
        """Run a DuckDB query against the tables and return the rows as dictionaries."""
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{self.path(table)}'"
                )
            result = connection.execute(sql)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]


def write_delivery_files(files, output_dir):
    """Write delivery table rows as uncompressed or gzip files and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file in files:
        data = (file["content"] or "").encode()
        (output_dir / file["file_name"]).write_bytes(
            gzip.compress(data) if file["file_name"].endswith(".gz") else data
        )
    return str(output_dir)


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows (tuples or dictionaries in column order), in any row order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0]), f"{df.columns} != {list(expected[0])}"
    actual_counts = Counter(map(_normalize_value, collect_rows(df)))
    expected_counts = Counter(map(_normalize_value, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return value.timestamp() if isinstance(value, datetime.datetime) else value
