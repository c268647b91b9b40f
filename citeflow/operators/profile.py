"""Column profiles for checking a table after a load."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from citeflow.functions.text import ColumnOrName, as_column
from citeflow.operators.joins import union_all
from citeflow.sources.tables import create_inline_table

# Distinct-count sketches have 2**14 registers: a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14

# The kinds of leaf by their stored types; any other type is profiled as text.
_TYPES_BY_KIND = {
    "number": NumericType,
    "time": (DateType, TimestampType, TimestampNTZType),
    "boolean": BooleanType,
}
# What is measured of a value of each kind, as SQL.
_MEASURE_SQL_BY_KIND = {
    "number": "double({})",
    "time": "timestamp({})",
    "text": "length(string({}))",
    "boolean": "int({})",
}


def profile_text(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column, read as text, with exact counts and the range of its values and lengths.

    Values are counted first, which spreads even a constant column over the cluster, and one scan serves all
    columns.
    """
    columns = list(columns or rows.columns)
    names = array(*map(lit, columns))
    texts = array(*(col(name).cast("string") for name in columns))
    cells = rows.select(
        posexplode(texts).alias("column_no", "value"), lit(1).alias("times")
    )
    # A weightless cell per column gives an empty table its profile, too.
    blanks = rows.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column_no"),
        lit(None).alias("value"),
        lit(0).alias("times"),
    )
    values = (
        cells.unionByName(blanks)
        .groupBy("column_no", "value")
        .agg(F.sum("times").alias("times"))
    )
    value, times = col("value"), col("times")
    return values.groupBy(get(names, "column_no").alias("column_name")).agg(
        F.sum(times).alias("row_count"),
        F.sum(when(value.isNull(), times).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", times).otherwise(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
    )


def profile_integers(rows: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """One row per named integer expression with its counts, range, moments and estimated distinct values."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            count_if(as_column(value).isNull()).alias("null_count"),
            F.min(value).cast("bigint").alias("min_value"),
            F.max(value).cast("bigint").alias("max_value"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for name, value in columns.items()
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def profile_by_type(rows: DataFrame) -> DataFrame:
    """One row per leaf field at any depth, with the figures that suit its ``kind``: number, time, text or boolean.

    A leaf has a slot for each row, or within lists for each element of the innermost one; a map is a list of keys and
    values. Each list is scanned by itself, and only one summary per leaf and task is shuffled.
    """
    slots, leaves = [], []
    pending = [(rows.select(struct("*").alias("item")), rows.schema, ())]
    while pending:
        items, data_type, above = pending.pop()
        described = []
        for path, value, found in _walk_struct_fields("item", data_type, above):
            if isinstance(found, ArrayType):
                pending.append(
                    (
                        items.selectExpr(f"explode({value}) AS item"),
                        found.elementType,
                        path,
                    )
                )
                continue
            kind = next(
                (
                    kind
                    for kind, types in _TYPES_BY_KIND.items()
                    if isinstance(found, types)
                ),
                "text",
            )
            measures = (
                f"{sql.format(value if name == kind else 'NULL')} AS {name}"
                for name, sql in _MEASURE_SQL_BY_KIND.items()
            )
            digest = f"if({value} IS NULL, NULL, xxhash64({value})) AS digest"
            described.append(
                f"struct({len(leaves)} AS leaf_no, {digest}, {', '.join(measures)})"
            )
            leaves.append((len(leaves), ".".join(path), kind))
        if described:
            slots.append(items.selectExpr(f"inline(array({', '.join(described)}))"))
    counts = {
        "value_count": count("digest"),
        "null_count": count_if(col("digest").isNull()),
        "approx_distinct": hll_sketch_estimate(hll_sketch_agg("digest", SKETCH_BITS)),
    }
    figures = counts | {
        "min_number": F.min("number"),
        "max_number": F.max("number"),
        "mean": avg("number"),
        "stddev": stddev_samp("number"),
        "min_time": F.min("time"),
        "max_time": F.max("time"),
        "min_length": F.min("text"),
        "max_length": F.max("text"),
        "true_count": F.sum("boolean"),
    }
    measured = (
        union_all(slots)
        .groupBy("leaf_no")
        .agg(*(figure.alias(name) for name, figure in figures.items()))
    )
    named = create_inline_table(
        rows.sparkSession, leaves, "leaf_no int, column_name string, kind string"
    )
    return (
        named.join(measured, "leaf_no", "left").drop("leaf_no").fillna(0, list(counts))
    )


def _walk_struct_fields(
    value: str, data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[tuple, str, DataType]]:
    """The path, SQL and type of each leaf and list that is reached from a value through structs alone."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_struct_fields(
                f"{value}.`{field.name.replace('`', '``')}`",
                field.dataType,
                (*path, field.name),
            )
    elif isinstance(data_type, MapType):
        entry = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        yield path, f"map_entries({value})", ArrayType(entry)
    else:
        yield path, value, data_type
