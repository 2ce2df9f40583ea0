"""Read and parse whole files as ``(file_name, content)`` rows.

Landing zones with many small files are often compacted into a table with this schema. The CSV and
JSON array parsers accept these rows whether they come from such a table or from a directory.
"""

import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    posexplode,
    replace,
    transform,
    url_decode,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from weirhouse.functions.json import (
    extract_fields_ignore_case,
    extract_fields,
    is_well_typed,
    parse_array,
    parse_record,
    cast_record,
    validate_record,
)
from weirhouse.operators.decoding import with_column_no_pushdown
from weirhouse.operators.parallelism import repartition_if_small


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file matching a path or glob as a single row. Spark skips zero-byte files."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(scanned_file_name(), col("value").alias("content"))


def scanned_file_name() -> Column:
    """Return each row's source file name, decoded from Spark's URL-encoded file metadata."""
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def filter_by_file_name(files_df: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose full name matches a case-sensitive glob (``*``, ``?`` or ``[...]``)."""
    regex = fnmatch.translate(pattern).removesuffix(r"\Z")
    return files_df.filter(col("file_name").rlike(rf"^{regex}\z"))


def parse_leniently(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's JSON array into ``records``, or set a rejection ``reason``.

    Elements are decoded like messages, so a type mismatch affects only that field. Only files with
    a mismatch are parsed a second time to extract the raw JSON of their elements.
    """

    def decode_record(fields: Column, raw_json: Column) -> Column:
        can_cast = fields.isNull() | raw_json.isNull() | is_well_typed(fields, schema)
        reparsed_record = validate_record(parse_record(raw_json, schema), schema)
        return when(can_cast, cast_record(fields, schema)).otherwise(reparsed_record)

    raw_elements = when(~_all_well_typed(schema), parse_array(col("content"), "string"))
    return _with_elements(files_df, _extract_exact_elements(schema)).select(
        "file_name",
        when(col("elements").isNull(), "not_an_array").alias("reason"),
        zip_with("elements", coalesce(raw_elements, array()), decode_record).alias(
            "records"
        ),
    )


def parse_strictly(
    files_df: DataFrame, schema: StructType, exact: bool = False
) -> DataFrame:
    """Parse like ``parse_leniently``, but reject a file on any element or field type mismatch.

    By default, field names match case-insensitively (ASCII only), the last non-null value is used
    for duplicates, and a null element is treated as an empty record. With ``exact``, names are
    case-sensitive and a null element is a type mismatch.
    """
    content = col("content")
    case_insensitive_elements = transform(
        parse_array(content, "map<string, variant>"),
        lambda fields: extract_fields_ignore_case(fields, schema),
    )
    is_not_array = col("elements").isNull() & parse_array(content, "variant").isNull()
    reason = when(_all_well_typed(schema), None).when(is_not_array, "not_an_array")
    parsed_df = _with_elements(
        files_df,
        _extract_exact_elements(schema) if exact else case_insensitive_elements,
    )
    records = transform("elements", lambda fields: cast_record(fields, schema))
    return with_column_no_pushdown(
        parsed_df, "reason", reason.otherwise("wrong_type")
    ).select(
        "file_name", "reason", when(col("reason").isNull(), records).alias("records")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record, with ``file_name`` and 1-based ``position``."""
    arrays_df = with_column_no_pushdown(parsed_df, "records", col("records"))
    records_df = arrays_df.select(
        "file_name", posexplode("records").alias("index", "record")
    )
    return records_df.select(
        "file_name", (col("index") + 1).alias("position"), "record.*"
    )


def _with_elements(files_df: DataFrame, elements: Column) -> DataFrame:
    return with_column_no_pushdown(
        repartition_if_small(files_df, "file_name"), "elements", elements
    )


def _extract_exact_elements(schema: StructType) -> Column:
    elements = parse_array(col("content"), "variant")
    return transform(elements, lambda element: extract_fields(element, schema))


def _all_well_typed(schema: StructType) -> Column:
    return forall("elements", lambda fields: is_well_typed(fields, schema))
