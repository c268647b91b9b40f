"""Load and save record schemas as JSON files, and prune them to the paths a job needs.

Inferring the schema on every load reads the data twice and gives different results for different files, so loads
always use a stored schema. Attributes are named ``_Name``, and the text of an element with attributes is ``_VALUE``.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from citeflow import filesystem

SchemaFile = str | Traversable

# CITATION_SCHEMA has the archive's fields; FULL_CITATION_SCHEMA has every known field of a citation record.
CITATION_SCHEMA = resources.files(__package__) / "stored_schemas" / "citation.json"
FULL_CITATION_SCHEMA = (
    resources.files(__package__) / "stored_schemas" / "full_citation.json"
)
DELETION_SCHEMA = resources.files(__package__) / "stored_schemas" / "deletion.json"

_VALUE_TAG = "_VALUE"
# Metadata key for fields that readers fill with null instead of parsing.
_UNREAD_FIELD = "unread"


def load_schema(spark: SparkSession, file: SchemaFile) -> StructType:
    """Load a schema in Spark's JSON format from a path on any file system, or from a package resource."""
    text = (
        filesystem.read_text(spark, file)
        if isinstance(file, str)
        else file.read_text(encoding="utf-8")
    )
    return StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Save a schema as sorted, indented JSON so that versions diff cleanly."""
    filesystem.write_text(
        spark, path, json.dumps(schema.jsonValue(), indent=2, sort_keys=True) + "\n"
    )


def save_schema_tree(spark: SparkSession, schema: StructType, path: str) -> None:
    """Save a schema in the tree format used by ``printSchema``."""
    filesystem.write_text(spark, path, schema.treeString())


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the given dotted paths and their descendants. Raise ``ValueError`` for an unknown path.

    Spark prunes nested columns automatically for Parquet but not for XML, where it builds every field in the schema
    for every record.
    """
    split_paths = [path.split(".") for path in paths]
    if not split_paths:
        raise ValueError("a schema needs at least one path")
    return _prune(schema, split_paths, depth=0)


def _prune(data_type: DataType, paths: list[list[str]], depth: int) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune(data_type.elementType, paths, depth))
    children = _fields(data_type)
    paths_by_child = defaultdict(list)
    for path in paths:
        if len(path) > depth:
            if path[depth] not in children:
                raise ValueError(f"the schema has no path {'.'.join(path)}")
            paths_by_child[path[depth]].append(path)
    selected_fields = [
        StructField(
            name,
            _prune(child.dataType, paths_by_child[name], depth + 1),
            metadata=child.metadata,
        )
        for name, child in children.items()
        if name in paths_by_child
    ]
    return (
        data_type
        if any(len(path) == depth for path in paths)
        else StructType(selected_fields)
    )


def present_paths(schema: StructType, paths: Iterable[str]) -> list[str]:
    """Resolve paths against the schema so that ``prune_schema`` accepts them, dropping those with an unknown root.

    A path into a text-only element is truncated at that element. If an element lacks the requested field, one of its
    other fields is substituted, which is enough to detect where the element occurs.
    """

    def resolve_path(data_type: DataType, segments: list[str]) -> list[str]:
        children = _fields(_unwrap_array(data_type))
        if not segments or not children:
            return []
        name = segments[0] if segments[0] in children else min(children)
        return [
            name,
            *resolve_path(
                children[name].dataType,
                segments[1:] if name == segments[0] else segments,
            ),
        ]

    known_paths = (
        segments for path in paths if (segments := path.split("."))[0] in schema.names
    )
    return [".".join(resolve_path(schema, segments)) for segments in known_paths]


def conform_schema(source: DataType, target: DataType) -> DataType:
    """Return the fields of ``source``, using the types and nesting of ``target`` for the fields they share.

    An inferred schema depends on the data in one delivery: a list that never repeats is not inferred as an array, an
    element without attributes becomes a scalar, and one malformed year turns all years into strings. Jobs cannot
    handle this schema drift.
    """
    if isinstance(target, ArrayType):
        return ArrayType(conform_schema(source, target.elementType))
    source = _unwrap_array(source)
    if not isinstance(target, StructType):
        return target
    source_fields = _fields(source) or {_VALUE_TAG: StructField(_VALUE_TAG, source)}
    target_fields = _fields(target)
    shared_fields = [
        StructField(
            name,
            conform_schema(source_fields[name].dataType, target_fields[name].dataType),
        )
        for name in target_fields
        if name in source_fields
    ]
    extra_fields = [
        field for name, field in _fields(source).items() if name not in target_fields
    ]
    return (
        StructType(shared_fields + extra_fields)
        if shared_fields or extra_fields
        else add_missing_fields(StructType(), target)
    )


def get_nonconforming_schema(
    source: StructType, target: StructType
) -> StructType | None:
    """Return the elements of ``source`` that would lose data in ``conform_schema``, with string leaves, or None.

    These are repeated elements where ``target`` expects one, and values with attributes where it expects a scalar.
    """
    paths = list(_find_nonconforming_paths(source, target))
    return with_text_leaves(prune_schema(source, paths)) if paths else None


def _find_nonconforming_paths(source: DataType, target: DataType) -> Iterator[str]:
    for name in _fields(source).keys() & _fields(target).keys():
        source_type, target_type = source[name].dataType, target[name].dataType
        non_element_fields = {
            child
            for child in _fields(_unwrap_array(source_type))
            if child.startswith("_")
        }
        if isinstance(source_type, ArrayType) and not isinstance(
            target_type, ArrayType
        ):
            yield name
        elif non_element_fields - {_VALUE_TAG} and not isinstance(
            _unwrap_array(target_type), StructType
        ):
            yield from (f"{name}.{child}" for child in non_element_fields)
        else:
            yield from (
                f"{name}.{subpath}"
                for subpath in _find_nonconforming_paths(
                    _unwrap_array(source_type), _unwrap_array(target_type)
                )
            )


def add_missing_fields(schema: DataType, target: DataType) -> DataType:
    """Add the missing fields of ``target`` to a schema from ``conform_schema``. The added fields are read as null."""
    if isinstance(target, ArrayType):
        return ArrayType(add_missing_fields(schema.elementType, target.elementType))
    if not isinstance(target, StructType):
        return schema
    existing_fields = _fields(schema)
    target_fields = [
        (
            StructField(
                name,
                add_missing_fields(existing_fields[name].dataType, field.dataType),
                metadata=existing_fields[name].metadata,
            )
            if name in existing_fields
            else StructField(name, field.dataType, metadata={_UNREAD_FIELD: True})
        )
        for name, field in _fields(target).items()
    ]
    return StructType(
        target_fields + [field for field in schema if field.name not in target.names]
    )


def get_text_element_names(schema: StructType) -> set[str]:
    """Return the names of the elements that are read as text everywhere they appear in the schema."""
    text_names = set()
    container_names = set()
    stack = list(schema)
    while stack:
        field = stack.pop()
        nested_fields = _fields(_unwrap_array(field.dataType))
        children = [
            child for name, child in nested_fields.items() if not name.startswith("_")
        ]
        if children:
            container_names.add(field.name)
        elif not field.name.startswith("_") and (
            not nested_fields or _VALUE_TAG in nested_fields
        ):
            text_names.add(field.name)
        stack += children
    return text_names - container_names


def with_text_leaves(schema: StructType) -> StructType:
    """Convert every leaf type to string. Fields to be read as null get a name that cannot occur in XML."""
    return _transform_schema(
        schema,
        lambda field: field.name + " " * (_UNREAD_FIELD in field.metadata),
        leaf=lambda _: StringType(),
    )


def with_lower_case_names(schema: StructType) -> StructType:
    """Convert every field name to lower case, including nested fields."""
    return _transform_schema(
        schema, lambda field: field.name.lower(), leaf=lambda data_type: data_type
    )


def _transform_schema(
    data_type: DataType,
    rename: Callable[[StructField], str],
    leaf: Callable[[DataType], DataType],
) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    rename(field), _transform_schema(field.dataType, rename, leaf)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_transform_schema(data_type.elementType, rename, leaf))
    return leaf(data_type)


def _fields(data_type: DataType) -> dict[str, StructField]:
    return (
        {field.name: field for field in data_type}
        if isinstance(data_type, StructType)
        else {}
    )


def _unwrap_array(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type
