"""Run configuration for the base table job."""

import tomllib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from citeflow import filesystem
from citeflow.sources.schemas import CITATION_SCHEMA, SchemaFile

DEFAULT_START_YEAR = "2000"


@dataclass(frozen=True)
class RunConfig:
    """Input XML path, output directory, earliest year to include and schema file for a run."""

    xml_path: str
    output_dir: str
    start_year: str | int = DEFAULT_START_YEAR
    schema_file: SchemaFile = CITATION_SCHEMA

    def __post_init__(self) -> None:
        # Years are compared as strings, so they only sort correctly if they have the same length.
        if not (len(str(self.start_year)) == 4 and str(self.start_year).isdigit()):
            raise ValueError(
                f"start_year must have four digits, not {self.start_year!r}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RunConfig":
        """Load the configuration from a TOML file whose keys match the fields of this class."""
        return cls(**tomllib.loads(filesystem.read_text(spark, path)))
