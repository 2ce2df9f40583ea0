"""Decode keyed messages into typed rows and encode them back, for both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct
from pyspark.sql.types import StructType

from weirhouse.functions.json import (
    format_record,
    parse_record,
    utf8_text,
    validate_record,
)
from weirhouse.operators.parallelism import repartition_if_small


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse a payload for every field tested. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def decode_messages(
    messages: DataFrame, schema: StructType, keep_as: str | None = None
) -> DataFrame:
    """Decode ``key`` to a string and ``value`` to a struct, keeping all rows and other columns.

    If ``keep_as`` is set, the raw key and value are preserved in a struct column of that name.
    """
    messages = repartition_if_small(messages, "value")
    if keep_as:
        messages = messages.withColumn(keep_as, struct("key", "value"))
    key, value = col("key"), col("value")
    parsed = messages.withColumns(
        {"key": utf8_text(key), "value": parse_record(value, schema)}
    )
    return with_column_no_pushdown(parsed, "value", validate_record(value, schema))


def flatten_value(decoded: DataFrame) -> DataFrame:
    """Flatten the ``value`` struct into top-level columns, preserving column order."""
    return decoded.select(
        *("value.*" if name == "value" else name for name in decoded.columns)
    )


def encode_messages(records: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Replace the schema's columns with a JSON ``value`` and a message key from column ``key``."""
    message = {
        "key": col(key).cast("string"),
        "value": format_record(struct(*schema.names)),
    }
    return records.withColumns(message).drop(*schema.names)
