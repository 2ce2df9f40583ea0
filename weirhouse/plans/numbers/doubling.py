"""Jobs that read CSV files, add a doubled column and write the result as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.times import utc_day
from weirhouse.operators.projection import with_scaled_column
from weirhouse.settings import SettingsError, parse_section
from weirhouse.sinks.csv import LOSSLESS_CSV_OPTIONS, read_written_csv, write_csv
from weirhouse.sources.base import Source
from weirhouse.sources.csv import CsvFileSource, EmbeddedCsvSource
from weirhouse.sources.recorded import RecordedSource, open_recorded_source
from weirhouse.sources.replay import Replay
from weirhouse.storage import Folder, create_scratch_folder
from weirhouse.streaming.job import StreamJob
from weirhouse.workspace import Workspace

INTEGER_SCHEMA = "id bigint, existing_column bigint"
DOUBLE_SCHEMA = "id bigint, existing_column double"
DATA_FILES_GLOB = "data*.csv"
ALL_CSV_FILES_GLOB = "*.csv"


def with_doubled(rows: DataFrame, column: str = "existing_column") -> DataFrame:
    """Add ``processed_column``, equal to ``column`` multiplied by two."""
    return with_scaled_column(rows, column, 2, "processed_column")


@dataclass(frozen=True)
class DoublingSettings:
    """Configuration for the doubling job.

    ``source_path`` is a path or glob pattern. If the files are embedded in a Parquet table, set
    ``packed_in`` to its path; the pattern is then matched against the file names. ``schema`` is a
    DDL string; if it is omitted, the types are inferred.
    """

    source_path: str
    destination_path: str
    column: str = "existing_column"
    schema: str | None = None
    packed_in: str | None = None
    multi_line: bool = False

    def __post_init__(self):
        if self.packed_in and not self.schema:
            raise SettingsError("packed files need a schema")


@dataclass(frozen=True)
class DoublingJob:
    """Reads CSV files, doubles a column and overwrites the destination with the result."""

    spark: SparkSession
    settings: DoublingSettings

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Any]) -> DoublingJob:
        """Build the job from ``DoublingSettings`` values; fail fast on a missing required key."""
        return cls(spark, parse_section(DoublingSettings, config))

    def read(self) -> DataFrame:
        """Read the rows of all matching files."""
        settings = self.settings
        if settings.packed_in:
            files = RecordedSource(
                self.spark, settings.packed_in, "file_name string, content string"
            )
            return EmbeddedCsvSource(
                files, settings.source_path, settings.schema
            ).read()
        return CsvFileSource(
            self.spark,
            settings.source_path,
            settings.schema,
            multi_line=settings.multi_line,
        ).read()

    def process(self, rows: DataFrame) -> DataFrame:
        """Return the rows with the doubled column added."""
        return with_doubled(rows, self.settings.column)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the destination, or raise ``SettingsError`` if it contains the source."""
        source_uri = Folder(
            self.spark, self.settings.packed_in or self.settings.source_path
        ).uri
        destination_uri = Folder(self.spark, self.settings.destination_path).uri
        if f"{source_uri}/".startswith(f"{destination_uri.rstrip('/')}/"):
            raise SettingsError(
                "destination_path holds the source, and would be replaced"
            )
        write_csv(rows, self.settings.destination_path)

    def run(self) -> DataFrame:
        """Read, process and write the data, then return the output read from the destination."""
        processed_df = self.process(self.read())
        self.write(processed_df)
        return read_written_csv(
            self.spark,
            self.settings.destination_path,
            processed_df.schema,
            self.settings.multi_line,
        )


def incremental_doubling_job(workspace: Workspace, source: Source) -> StreamJob:
    """Build a job that appends the doubled rows of files not processed by an earlier run.

    ``source`` is a CSV source with the ``INTEGER_SCHEMA`` columns plus the file name.
    """
    schema = f"file_name string, {INTEGER_SCHEMA}, processed_column bigint"
    # Enable multiLine because even a file name may contain a line break.
    csv_options = LOSSLESS_CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}
    table = workspace.append_table(
        "doubled", schema, table_format="csv", options=csv_options
    )
    return StreamJob("incremental-doubling", source, with_doubled, table)


def csv_double_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the integers in the recorded data files, and read the output back."""
    settings = DoublingSettings(
        source_path=DATA_FILES_GLOB,
        destination_path=create_scratch_folder(spark, "doubled").path,
        schema=INTEGER_SCHEMA,
        packed_in=open_recorded_source(spark, data_dir, "number_files").path,
    )
    return DoublingJob(spark, settings).run()


def csv_double_configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured job on the data files, then on all CSV files, overwriting the output."""
    config = {
        "destination_path": create_scratch_folder(spark, "doubled").path,
        "schema": DOUBLE_SCHEMA,
        "packed_in": open_recorded_source(spark, data_dir, "number_files").path,
    }
    DoublingJob.from_config(spark, {**config, "source_path": DATA_FILES_GLOB}).run()
    return DoublingJob.from_config(
        spark, {**config, "source_path": ALL_CSV_FILES_GLOB}
    ).run()


def csv_double_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental doubling job on each day's new data files, appending to one folder."""
    files = open_recorded_source(spark, data_dir, "number_files").read()
    with Replay(files, utc_day("landed_at"), spread_by="file_name") as replay:
        source = EmbeddedCsvSource(
            replay, DATA_FILES_GLOB, INTEGER_SCHEMA, with_file_name=True
        )
        job = incremental_doubling_job(Workspace.scratch(spark), source)
        for _ in replay.day_by_day():
            job.catch_up()
    return job.table.read()
