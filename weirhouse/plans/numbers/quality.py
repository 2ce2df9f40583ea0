"""Data quality checks for landed CSV files and lines that do not match the expected schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import LongType

from weirhouse.functions.numbers import parse_as, get_type_name, infer_type_rank
from weirhouse.operators.decoding import with_column_no_pushdown
from weirhouse.plans.numbers.doubling import ALL_CSV_FILES_GLOB, INTEGER_SCHEMA
from weirhouse.schemas import to_struct_type
from weirhouse.sinks.versioned import SnapshotTable
from weirhouse.sources.csv import parse_csv_lines, cast_fields
from weirhouse.sources.files import filter_by_file_name
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.storage import materialize
from weirhouse.workspace import Workspace

QUARANTINED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, reason string"
)

# Fast path: nearly all lines match this, so the scan for invalid lines can skip re-parsing them.
_VALID_LINE_PATTERN = r"^-?[0-9]{1,18},-?[0-9]{1,18}\z"


def infer_file_types(files: DataFrame) -> DataFrame:
    """Return each file's row count and narrowest column types, plus the folder-wide value type."""
    type_ranks_df = parse_csv_lines(files, ["id", "value"]).select(
        "file_name",
        "line_no",
        infer_type_rank(col("fields.id")).alias("id_rank"),
        infer_type_rank(col("fields.value")).alias("value_rank"),
    )
    file_stats_df = (
        type_ranks_df.unionByName(files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("line_no").alias("n_rows"),
            F.max("id_rank").alias("id_rank"),
            F.max("value_rank").alias("value_rank"),
        )
    )
    file_stats_df = materialize(file_stats_df, "file-types")
    return file_stats_df.select(
        "file_name",
        "n_rows",
        get_type_name(col("id_rank")).alias("id_type"),
        get_type_name(col("value_rank")).alias("value_type"),
        get_type_name(file_stats_df.agg(F.max("value_rank")).scalar()).alias(
            "folder_value_type"
        ),
    )


def validate_lines(
    workspace: Workspace, files: DataFrame
) -> tuple[SnapshotTable, SnapshotTable]:
    """Write valid lines to a typed table and invalid lines to a quarantine table; return both."""
    schema = to_struct_type(INTEGER_SCHEMA)
    reject_reason = (
        when(~col("fits"), "field_count")
        .when(_is_invalid_integer(col("fields.id")), "bad_id")
        .when(_is_invalid_integer(col("fields.existing_column")), "bad_value")
    )
    lines = with_column_no_pushdown(
        parse_csv_lines(files, schema.names), "reason", reject_reason
    )

    valid_table = workspace.snapshot_table(
        "numbers", f"file_name string, {INTEGER_SCHEMA}"
    )
    valid_table.write(cast_fields(lines.filter(col("reason").isNull()), schema))
    quarantine_table = workspace.snapshot_table(
        "numbers_quarantine", QUARANTINED_LINES_SCHEMA
    )
    quarantine_table.write(
        lines.filter(
            ~col("line").rlike(_VALID_LINE_PATTERN) & col("reason").isNotNull()
        )
    )
    return valid_table, quarantine_table


def _is_invalid_integer(text: Column) -> Column:
    return text.isNotNull() & parse_as(text, LongType()).isNull()


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types to find the files that widen the folder's schema."""
    return infer_file_types(
        open_recorded_source(spark, data_dir, "number_files").read()
    )


def csv_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed CSV files, and list the quarantined lines with their reasons."""
    files = filter_by_file_name(
        open_recorded_source(spark, data_dir, "number_files").read(), ALL_CSV_FILES_GLOB
    )
    _, quarantine_table = validate_lines(Workspace.scratch(spark), files)
    return quarantine_table.read()
