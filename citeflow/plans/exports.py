"""Export the normalised table for tools that only read CSV."""

import itertools
import json
import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, element_at, regexp_replace, split

from citeflow import filesystem
from citeflow.operators.normalize import (
    AUTHOR_ROW_COLUMNS,
    AUTHOR_ROW_PATHS,
    AUTHOR_ROW_SCHEMA,
    author_rows,
)
from citeflow.scratch import scratch_path
from citeflow.session import bulk_file_listing
from citeflow.sinks.csv import (
    read_csv,
    read_csv_with_schema,
    write_csv,
    write_csv_with_schema,
)
from citeflow.sinks.publish import publishing
from citeflow.sources import delivery, xml
from citeflow.sources.tables import create_inline_table, read_table

logger = logging.getLogger(__name__)

_EXTENSION_PATTERN = r"(\.xml)?(\.gz)?$"
_BATCH_MANIFEST_FILE = "_inputs.json"
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def export_csv_with_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the author rows with their ``record_id`` as CSV plus a schema file, then read the export back."""
    output_dir = output_dir or scratch_path(spark, "author-rows-csv")
    write_csv_with_schema(
        author_rows(read_table(spark, data_dir, "citations"), keep=["record_id"]),
        output_dir,
    )
    return read_csv_with_schema(spark, output_dir)


def convert_files_to_csv(
    spark: SparkSession, input_dir: str, output_dir: str, files_per_wave: int = 20_000
) -> DataFrame:
    """Convert each XML file to normalised CSV, e.g. ``base0012.xml.gz`` to the partition ``wave-N/input=base0012``.

    Each batch (wave) of files runs as one Spark job and is published atomically with a single rename. A restart skips
    completed batches, so an interruption loses at most the batch in progress. Returns the rows of all outputs.
    """
    files = delivery.list_files(spark, input_dir)
    paths_by_stem = {
        re.sub(_EXTENSION_PATTERN, "", name, count=1): path
        for name, path in files.items()
    }
    if len(paths_by_stem) < len(files):
        raise ValueError(
            f"{input_dir} holds files that differ only in their extension and would share an output"
        )
    batch_dirs = [
        entry.path
        for entry in filesystem.list_directory(spark, output_dir)
        if entry.name.startswith("wave-")
    ]
    completed = {
        name
        for path in batch_dirs
        for name in json.loads(
            filesystem.read_text(spark, f"{path}/{_BATCH_MANIFEST_FILE}")
        )
    }
    pending = sorted(paths_by_stem.keys() - completed)
    logger.info("%d of %d files are still to be converted", len(pending), len(files))
    next_batch_id = int(batch_dirs[-1].rpartition("-")[2]) + 1 if batch_dirs else 1
    for batch_id, names in enumerate(
        itertools.batched(pending, files_per_wave), start=next_batch_id
    ):
        _convert_batch(
            spark,
            {name: paths_by_stem[name] for name in names},
            f"{output_dir}/wave-{batch_id:06}",
        )
    return read_converted_files(spark, output_dir)


def _convert_batch(spark: SparkSession, files: Mapping[str, str], folder: str) -> None:
    with bulk_file_listing(spark):
        records = xml.filter_valid_records(
            xml.read_citations(spark, list(files.values()), AUTHOR_ROW_PATHS)
        )
    rows = author_rows(
        records.withColumn(
            "input", regexp_replace("file_name", _EXTENSION_PATTERN, "")
        ),
        keep=["input"],
    )
    observation = Observation()
    # The v2 committer is safe here: tasks commit directly, but the batch stays hidden until it is complete.
    with publishing(spark, folder) as staging_dir:
        write_csv(
            rows.observe(observation, collect_set("input").alias("inputs")),
            staging_dir,
            ["input"],
            **_COMMITTER_V2_OPTIONS,
        )
        if empty_inputs := files.keys() - observation.get["inputs"]:
            headers = create_inline_table(
                spark,
                [(name, ",".join(AUTHOR_ROW_COLUMNS)) for name in empty_inputs],
                "input string, value string",
            )
            headers.write.options(**_COMMITTER_V2_OPTIONS).mode("append").partitionBy(
                "input"
            ).text(staging_dir)
        filesystem.write_text(
            spark,
            f"{staging_dir}/{_BATCH_MANIFEST_FILE}",
            json.dumps(list(files), indent=0),
        )


def read_converted_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all outputs of ``convert_files_to_csv``, adding the ``file_no`` of each row's source file."""
    partition_dir = delivery.percent_decode(
        element_at(split("_metadata.file_path", "/"), -2)
    )
    with bulk_file_listing(spark):
        rows = read_csv(spark, output_dir, AUTHOR_ROW_SCHEMA)
    # Decode a second time because Spark also escapes partition values in directory names.
    return rows.select(
        delivery.file_number(delivery.percent_decode(partition_dir)).alias("file_no"),
        *AUTHOR_ROW_COLUMNS,
    )
