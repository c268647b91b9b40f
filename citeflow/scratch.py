"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citeflow import filesystem

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, kept until the application or enclosing scratch scope ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in streaming jobs."""
    with filesystem.staging_folder(spark, _application_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = get_checkpoint_dir(spark)
    if (app_id, checkpoint_dir) not in _application_folders:
        _application_folders[app_id, checkpoint_dir] = filesystem.create_app_temp_dir(
            spark, checkpoint_dir
        )
    return _application_folders[app_id, checkpoint_dir]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for results that are reused or built iteratively.

    Writes Parquet instead of a checkpoint so that downstream steps benefit from column pruning and accurate
    size statistics for query planning.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize ``df`` and compute a numeric aggregate in the same pass; the metric is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0
