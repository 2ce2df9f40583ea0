"""Functions to parse JSON with a fixed schema, inspect it without a schema, and serialize it."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    is_variant_null,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from weirhouse.functions.sql import quoted
from weirhouse.functions.times import parse_iso_timestamp

# Accept standard JSON only. Timestamps without an offset are interpreted as UTC.
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CORRUPT_RECORD_COLUMN = "_doubtful_payload"

# Type names that ``schema_of_variant`` returns for JSON numbers and JSON null.
_NUMBER_OR_NULL = "^(BIGINT|DECIMAL|DOUBLE|VOID)"


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return make_valid_utf8(value.cast("string"))


def parse_record(payload: Column, schema: StructType) -> Column:
    """Parse a JSON string or UTF-8 bytes into a struct to be checked by ``validate_record``.

    Returns null for a null or blank payload, and a struct of nulls for any other payload that is
    not a JSON object. A missing or mistyped field is null and does not affect the other fields.
    Timestamps are left as strings.
    """
    read_schema = with_timestamps_as_strings(schema).add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    options = _READ_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return from_json(payload.cast("string"), read_schema, options)


def validate_record(parsed: Column, schema: StructType) -> Column:
    """Convert a ``parse_record`` result to the schema, with all fields null for malformed JSON.

    Spark sometimes continues parsing after a syntax error within a field, as it does after a type
    mismatch. To distinguish the two, only the few payloads flagged as corrupt are parsed again.
    """
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    is_malformed = corrupt_record.isNotNull() & try_parse_json(corrupt_record).isNull()
    all_null_record = struct(*len(schema) * [lit(None)]).cast(schema)
    record = parsed.dropFields(_CORRUPT_RECORD_COLUMN)
    for field in filter(_is_timestamp_field, schema):
        record = record.withField(
            quoted(field.name), parse_iso_timestamp(parsed[field.name])
        )
    return when(is_malformed, all_null_record).otherwise(record)


def with_timestamps_as_strings(schema: StructType) -> StructType:
    """Return the schema with timestamp fields typed as strings, to preserve their raw values."""
    string_fields = (StructField(field.name, StringType()) for field in schema)
    return StructType(
        [
            as_string if _is_timestamp_field(field) else field
            for field, as_string in zip(schema, string_fields)
        ]
    )


def _is_timestamp_field(field: StructField) -> bool:
    return field.dataType == TimestampType()


def format_record(record: Column) -> Column:
    """Serialize a struct as a JSON object with all fields in schema order, including nulls."""
    return to_json(record, _WRITE_OPTIONS)


def parse_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array, returning null unless it is a well-formed array of ``element_type``."""
    return from_json(text, f"array<{element_type}>", _READ_OPTIONS)


def extract_fields(variant: Column, schema: StructType) -> Column:
    """Extract the schema's fields as a struct of variants; null if the input is not an object."""
    return variant.try_cast(
        StructType([StructField(name, VariantType()) for name in schema.names])
    )


def extract_fields_ignore_case(variant_map: Column, schema: StructType) -> Column:
    """Extract the last non-null value of each field from a map of variants, ignoring ASCII case.

    A mistyped value is never overwritten, so that ``is_well_typed`` can detect it. Most objects
    have exactly the schema's field names in schema order, and skip the search.
    """
    entries = map_entries(variant_map)

    def find_last_value(field: StructField) -> Column:
        def merge_entry(acc: Column, entry: Column) -> Column:
            value = entry["value"]
            key_matches = entry["key"].rlike(rf"(?i)^{re.escape(field.name)}\z")
            should_replace = (
                key_matches
                & ~is_variant_null(value)
                & (acc.isNull() | _matches_field_type(acc, field))
            )
            return when(should_replace, value).otherwise(acc)

        return aggregate(entries, lit(None).cast("variant"), merge_entry).alias(
            field.name
        )

    keys_match_schema = map_keys(variant_map) == lit(schema.names)
    direct_lookup = struct(*(variant_map[name].alias(name) for name in schema.names))
    return when(keys_match_schema, direct_lookup).otherwise(
        struct(*map(find_last_value, schema))
    )


def parse_object(payload: Column) -> Column:
    """Parse a JSON object into a map of its top-level fields; null if not a well-formed object."""
    return try_parse_json(utf8_text(payload)).try_cast("map<string, variant>")


def get_json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.isNotNull(), "number")
    )


def cast_record(record: Column, schema: StructType) -> Column:
    """Cast a struct of variants that passes ``is_well_typed`` to the schema's types."""
    typed_fields = (
        record[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    )
    return struct(*typed_fields)


def is_well_typed(record: Column, schema: StructType) -> Column:
    """Check that a struct of variants is not null and that its non-null fields match the schema."""
    is_valid = record.isNotNull()
    for field in schema:
        is_valid &= _matches_field_type(record[field.name], field)
    # A missing field makes the result null unless another check is false. Treat null as valid.
    return coalesce(is_valid, lit(True))


def _matches_field_type(variant: Column, field: StructField) -> Column:
    variant_type = schema_of_variant(variant)
    if isinstance(field.dataType, NumericType):
        return variant_type.rlike(_NUMBER_OR_NULL)
    return variant_type.isin("STRING", "VOID")
