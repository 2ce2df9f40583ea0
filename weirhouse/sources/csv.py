"""Sources for CSV files with a header, stored in a directory or embedded in a table.

In both cases, the first non-blank line is the header, blank lines are skipped, and fields are
matched by position. Missing, empty or malformed fields become null without affecting other fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from weirhouse.functions.numbers import parse_as
from weirhouse.operators.decoding import with_column_no_pushdown
from weirhouse.operators.parallelism import repartition_if_small
from weirhouse.schemas import to_struct_type
from weirhouse.sources.base import Source, get_batch_limit_options
from weirhouse.sources.files import filter_by_file_name, scanned_file_name

# Quotes in quoted fields are escaped by doubling (RFC 4180). Timestamps without an offset are UTC.
CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}

# Moved files keep their modification time, and by default Spark skips files over a week old.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Matches a comma followed by either a quoted field or everything up to the next comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*)'


@dataclass(frozen=True)
class CsvFileSource:
    """A source for CSV files matching a path or glob, using Spark's splittable CSV reader.

    Without a schema, column names come from the header and types are inferred, which requires a
    second pass. ``multi_line`` allows line breaks in quoted fields but makes files non-splittable.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    with_file_name: bool = False
    multi_line: bool = False

    def read(self) -> DataFrame:
        reader = self.spark.read.options(
            **self._options(), inferSchema=self.schema is None
        )
        return self._named(reader.csv(self.path, self.schema))

    def read_stream(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(
                "a stream of CSV files needs a schema: later files cannot change it"
            )
        reader = self.spark.readStream.options(
            **self._options(), **get_batch_limit_options(self.spark)
        )
        return self._named(
            reader.options(**_MAX_FILE_AGE_OPTIONS).csv(self.path, self.schema)
        )

    def _options(self) -> dict[str, str]:
        return {**CSV_OPTIONS, "multiLine": str(self.multi_line)}

    def _named(self, df: DataFrame) -> DataFrame:
        return df.select(scanned_file_name(), "*") if self.with_file_name else df


@dataclass(frozen=True)
class EmbeddedCsvSource:
    """A source for CSV files stored as ``(file_name, content)`` rows, filtered by a name glob."""

    files: Source
    pattern: str
    schema: StructType | str
    with_file_name: bool = False

    def read(self) -> DataFrame:
        return self._records(self.files.read())

    def read_stream(self) -> DataFrame:
        return self._records(self.files.read_stream())

    def _records(self, files_df: DataFrame) -> DataFrame:
        schema = to_struct_type(self.schema)
        df = cast_fields(
            parse_csv_lines(filter_by_file_name(files_df, self.pattern), schema.names),
            schema,
        )
        return df if self.with_file_name else df.drop("file_name")


def parse_csv_lines(files_df: DataFrame, field_names: list[str]) -> DataFrame:
    """Parse CSV files into one row per non-blank line after the header.

    Output columns: ``file_name``; ``line_no``, the 1-based line number in the file; the raw
    ``line``; ``fields``, a struct of strings named by ``field_names``; and ``fits``, which is true
    if the line has exactly the expected number of fields.

    Each file is parsed by the task that read it.
    """
    lines_df = _explode_data_lines(repartition_if_small(files_df, "file_name"))
    fields = (
        _unquote_field(get("parts", i)).alias(name)
        for i, name in enumerate(field_names)
    )
    return with_column_no_pushdown(lines_df, "parts", _split_line(col("line"))).select(
        "file_name",
        (col("index").cast("bigint") + 1).alias("line_no"),
        "line",
        struct(*fields).alias("fields"),
        (size("parts") == len(field_names)).alias("fits"),
    )


def cast_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the fields from ``parse_csv_lines`` to the schema's types, keeping ``file_name``."""
    fields = col("fields")
    typed_cols = (
        parse_as(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return lines_df.select("file_name", *typed_cols)


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    leading_whitespace = regexp_extract("content", r"^\s*", 0)
    header_index = regexp_count(leading_whitespace, lit("\n"))
    return (
        with_column_no_pushdown(files_df, "header_index", header_index)
        .select("*", posexplode(split("content", r"\r?\n")).alias("index", "line"))
        .filter((col("index") > col("header_index")) & col("line").rlike(r"\S"))
        .select("file_name", "index", "line")
    )


def _split_line(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return nullif(when(is_quoted, unquoted).otherwise(field), lit(""))
