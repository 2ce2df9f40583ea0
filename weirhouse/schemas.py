"""Schemas of the three feeds and of their JSON payloads."""

from pyspark.sql.types import StructField, StructType

INVOICE_SCHEMA = (
    StructType()
    .add("invoice_id", "string")
    .add("customer_id", "string")
    .add("amount", "double")
    .add("invoice_date", "string")
    .add("due_date", "string")
)

TRADE_SCHEMA = (
    StructType()
    .add("CreatedTime", "timestamp")
    .add("Type", "string")
    .add("Amount", "double")
    .add("BrokerCode", "string")
)

SENSOR_SCHEMA = StructType().add("CreatedTime", "timestamp").add("Reading", "double")

# Schema for tables of raw, undecoded messages.
RAW_MESSAGE_SCHEMA = StructType().add("key", "string").add("value", "string")

# Parquet options for raw messages. Payloads rarely repeat, so dictionary encoding only adds
# overhead. Files split only at row group boundaries, and a default row group is too big for a task.
RAW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "100000",
}


def prune_schema(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields. Skipping the rest makes parsing much cheaper."""
    return StructType([schema[name] for name in names])


def is_schema_superset(new: StructType, old: StructType) -> bool:
    """Return whether ``new`` only adds fields to ``old``, at any nesting depth."""

    def is_compatible(field: StructField) -> bool:
        new_type = new[field.name].dataType
        if isinstance(new_type, StructType) and isinstance(field.dataType, StructType):
            return is_schema_superset(new_type, field.dataType)
        return new_type == field.dataType

    return set(old.names) <= set(new.names) and all(map(is_compatible, old))


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
