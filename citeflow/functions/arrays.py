"""Column expressions for arrays that may be null or contain null elements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    exists,
    explode,
    explode_outer,
    flatten,
    lit,
    transform,
    when,
)

from citeflow.functions.text import ColumnOrName, fold

LIST_SEPARATOR = "|"


def flatten_arrays(arrays: ColumnOrName) -> Column:
    """Flatten an array of arrays in order. Unlike ``F.flatten``, a null inner array does not make the result null."""
    return flatten(array_compact(arrays))


def join_values(values: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Join the non-null values, returning null for a null array and ``''`` for an empty or all-null array."""
    return array_join(values, separator)


def join_values_or_null(
    values: ColumnOrName, separator: str = LIST_SEPARATOR
) -> Column:
    """Join the non-null values, returning null if there are none."""
    return when(has_non_null(values), array_join(values, separator))


def has_non_null(values: ColumnOrName) -> Column:
    """Return whether the array contains a non-null element. The result is never null."""
    return coalesce(exists(values, lambda value: value.isNotNull()), lit(False))


def contains_value(values: ColumnOrName, value: Column) -> Column:
    """Return whether the array contains ``value``. The result is never null."""
    return coalesce(array_contains(values, value), lit(False))


def count_elements(values: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def count_non_null(values: ColumnOrName) -> Column:
    """Return the number of non-null elements, or 0 for a null array."""
    return count_elements(array_compact(values))


def distinct_values(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in order of first occurrence, treating a null array as empty."""
    return coalesce(array_distinct(array_compact(values)), array())


def distinct_normalized(texts: ColumnOrName) -> Column:
    """Normalise strings with ``fold`` and return the distinct non-null values, treating a null array as empty."""
    return distinct_values(transform(texts, fold))


def explode_keep_null(values: ColumnOrName, keep_empty: bool = False) -> Column:
    """Explode an array, emitting one null row for a null array. Empty arrays emit a row only with ``keep_empty``."""
    if keep_empty:
        return explode_outer(values)
    return explode(coalesce(values, array(lit(None))))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator to prevent repeated evaluation.

    Spark inlines a regular expression into every filter on its result. That parses a record once per predicate and can
    make the generated method too large for the JVM to compile. Filters on a generator's output are not pushed down.
    """
    return explode(array(expression))
