"""Read a delivery of XML files as text chunks.

A delivery is either *loose* (a file, folder or glob of uncompressed and gzip files) or *packed* (a Parquet table with
one row per file, used to archive large numbers of small files). Both are read with the same schema:

* ``file_no``, ``file_name``, ``published_at``: for a loose file, the last number in its name, the name itself and its
  modification time;
* ``content``: the full text of a packed file, or the text of a loose file from one record's start tag to the next;
* ``path_id``, ``block_start``: a hash of a loose file's path, and the offset of the chunk's input split.

Loose files are never loaded fully into memory, and large uncompressed files are split across tasks.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from citeflow.functions.text import ColumnOrName
from citeflow.operators.ordered import SegmentedWindow
from citeflow.session import set_default_arrow_batch_size, get_size_setting_bytes
from citeflow.sources import markup
from citeflow.sources.tables import create_inline_table, is_table

Paths = str | Sequence[str]

PACKED_SCHEMA = (
    "file_no bigint, file_name string, published_at timestamp, content string"
)

_GZIP_RATIO = 8
_MAX_SKEW_RATIO = 1.5


def is_packed(path: Paths) -> bool:
    """Return whether the delivery is a Parquet table of files."""
    return isinstance(path, str) and is_table(path)


def scan_delivery(
    reader: DataFrameReader | DataStreamReader, path: Paths, row_tag: str
) -> DataFrame:
    """Read a delivery as chunks, using ``spark.read`` or ``spark.readStream``."""
    if is_packed(path):
        default_columns = {
            "path_id": lit(None).cast("bigint"),
            "block_start": lit(0).cast("bigint"),
        }
        return reader.schema(PACKED_SCHEMA).parquet(path).withColumns(default_columns)
    # Split on start tags so that each record keeps its end tag, which distinguishes it from a truncated record.
    start_tag = f"<{row_tag}"
    is_preamble = col("value").rlike(r"^\s*(<|\z)")
    chunks_df = reader.text(path, lineSep=start_tag).select(
        file_number(scanned_file_name()).alias("file_no"),
        scanned_file_name().alias("file_name"),
        col("_metadata.file_modification_time").alias("published_at"),
        when(is_preamble, col("value"))
        .otherwise(concat(lit(start_tag), "value"))
        .alias("content"),
        path_id().alias("path_id"),
        col("_metadata.file_block_start").alias("block_start"),
    )
    return _rejoin_sections(chunks_df, f"</{row_tag}>")


def _rejoin_sections(chunks_df: DataFrame, end_tag: str) -> DataFrame:
    """Reassemble records that were split at a start tag inside a CDATA section, comment or processing instruction.

    Such records are very rare, and batches without any pass through unchanged.
    """
    unclosed_pattern = markup.unclosed_section_pattern()

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if buffer or batch["is_open"].true_count:
                buffer += batch.to_pylist()
                batch = pa.RecordBatch.from_pylist(
                    list(flush_records(buffer, is_last=False)), batch.schema
                )
            yield batch
        if buffer:
            yield pa.RecordBatch.from_pylist(
                list(flush_records(buffer, is_last=True)), batch.schema
            )

    def flush_records(buffer: list[dict], is_last: bool) -> Iterator[dict]:
        while buffer and (count := count_first_record_chunks(buffer) or int(is_last)):
            yield buffer[0] | {
                "content": "".join(chunk["content"] for chunk in buffer[:count])
            }
            del buffer[:count]

    def count_first_record_chunks(buffer: list[dict]) -> int | None:
        """Count the chunks needed to close the first chunk's section: 1 if it never closes, None if not yet known."""
        text = ""
        for count, chunk in enumerate(buffer, start=1):
            if not buffer[0]["is_open"] or any(
                chunk[name] != buffer[0][name] for name in ("path_id", "block_start")
            ):
                return 1
            text, found_end_tag, _ = (text + chunk["content"]).partition(end_tag)
            if not re.match(unclosed_pattern, text):
                return count
            if found_end_tag:
                return 1
        return None

    is_open = ~col("content").contains(end_tag) & col("content").rlike(unclosed_pattern)
    flagged_df = chunks_df.withColumn("is_open", is_open)
    set_default_arrow_batch_size(chunks_df.sparkSession)
    return flagged_df.mapInArrow(merge_chunks, flagged_df.schema.toDDL()).drop(
        "is_open"
    )


def path_id() -> Column:
    """Return a hash of each row's source file path."""
    return xxhash64("_metadata.file_path")


def scanned_file_name() -> Column:
    """Return the name of each row's source file."""
    return percent_decode("_metadata.file_name")


def percent_decode(name: ColumnOrName) -> Column:
    """Decode a path component to match the file system, since Spark reports paths percent-encoded."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def file_number(name: ColumnOrName) -> Column:
    """Extract the last number in a file name, e.g. 12 from ``base18n0012.xml.gz``."""
    return regexp_extract(name, r"(\d+)\D*\z", 1).try_cast("bigint")


def file_identity() -> Column:
    """Return the key that identifies a file across deliveries: its number, or its name if it has no number."""
    return coalesce(col("file_no").cast("string"), "file_name")


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the name of each loose file, including empty files, to its glob-escaped path."""
    files = {}
    for file_path in _list_input_paths(spark, path):
        name = file_path.rpartition("/")[2]
        if name in files:
            raise ValueError(f"two files of {path} are named {name}")
        files[name] = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file_path)
    return files


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_no`` and ``file_name`` for every file in a delivery, including empty files."""
    if is_packed(path):
        return (
            spark.read.schema(PACKED_SCHEMA)
            .parquet(path)
            .select("file_no", "file_name")
        )
    # Scans skip empty files, so take the names from the file listing that Spark uses to plan the scan.
    names = {
        (file_path.rpartition("/")[2],) for file_path in _list_input_paths(spark, path)
    }
    files_df = create_inline_table(spark, sorted(names), "file_name string")
    return files_df.select(file_number("file_name").alias("file_no"), "file_name")


def _list_input_paths(spark: SparkSession, path: str) -> list[str]:
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def assign_first_slots(spark: SparkSession, path: str) -> DataFrame:
    """Assign slots in load order from the delivery's file listing, returning the ``first_slot`` of each ``copy_id``.

    Each file gets one slot per possible input split. ``slot_in_file`` gives a chunk's slot within its file.
    """
    if is_packed(path):
        files_df = file_inventory(spark, path).withColumns(
            {"copy_id": monotonically_increasing_id(), "slots": lit(1)}
        )
    else:
        files_df = list_file_metadata(spark, path).select(
            file_number(scanned_file_name()).alias("file_no"),
            scanned_file_name().alias("file_name"),
            path_id().alias("copy_id"),
            (slot_in_file(spark, col("length")) + 1).alias("slots"),
        )
    load_order = SegmentedWindow(keys=[], order=["file_no", "file_name", "copy_id"])
    cumulative_df = load_order.with_running_sum(
        load_order.split(files_df), "end", "slots"
    )
    return cumulative_df.select(
        "copy_id", (col("end") - col("slots")).alias("first_slot")
    )


def slot_in_file(spark: SparkSession, offset: Column) -> Column:
    """Return the slot index of a byte offset: the offset divided by Spark's minimum split size, rounded down."""
    min_split_bytes = min(
        get_size_setting_bytes(spark, f"spark.sql.files.{name}")
        for name in ("maxPartitionBytes", "openCostInBytes")
    )
    return floor(offset / max(min_split_bytes, 1))


def fingerprint(spark: SparkSession, path: str, *settings: str) -> str:
    """Return a hash of ``settings`` and the delivery, using only file paths, sizes and modification times."""
    summary_df = list_file_metadata(spark, path).agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return hashlib.sha256(repr((*summary_df.first(), *settings)).encode()).hexdigest()[
        :20
    ]


def has_skewed_splits(spark: SparkSession, path: Paths) -> bool:
    """Estimate from file sizes whether a scan task could read far more than the per-core average."""
    cores = spark.sparkContext.defaultParallelism
    length = col("length")
    is_gzip = col("path").endswith(".gz")
    max_partition_bytes = lit(
        get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    largest_split = least(
        F.max(when(~is_gzip, length).otherwise(0)), max_partition_bytes
    )
    if not is_packed(path):
        # Spark uses smaller splits for small inputs, but that does not help a table with large row groups.
        padded_length = length + get_size_setting_bytes(
            spark, "spark.sql.files.openCostInBytes"
        )
        largest_split = least(largest_split, F.sum(padded_length) / cores)
    uncompressed_length = when(is_gzip, length * _GZIP_RATIO)
    bytes_per_core = F.sum(uncompressed_length.otherwise(length)) / cores
    is_skewed = (
        greatest(largest_split, F.max(uncompressed_length))
        > _MAX_SKEW_RATIO * bytes_per_core
    )
    return bool(list_file_metadata(spark, path).agg(is_skewed).first()[0])


def list_file_metadata(spark: SparkSession, path: Paths) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each non-empty file without opening it."""
    return spark.read.format("binaryFile").load(path).drop("content")
