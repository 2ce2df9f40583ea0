"""Recorded historical data: a directory with one Parquet table, ``<name>.parquet``, per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sources.base import get_batch_limit_options

_FILES_SCHEMA = "file_name string, landed_at timestamp, content string"
_ARRIVALS_SCHEMA = "msg_key string, msg_value string, arrived_at timestamp"

MESSAGE_LOG_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_timestamp timestamp, timestamp_type int"
)

STORED_SCHEMAS = {
    "number_files": _FILES_SCHEMA,
    "invoice_files": _FILES_SCHEMA,
    "invoice_messages": MESSAGE_LOG_SCHEMA,
    "invoice_archive": (
        f"msg_key string, msg_value {INVOICE_SCHEMA.simpleString()}, topic string, msg_timestamp timestamp"
    ),
    "prior_totals": "customer_id string, total_amount double",
    "trade_messages": _ARRIVALS_SCHEMA,
    "sensor_messages": _ARRIVALS_SCHEMA,
}

# Maps stored column names to their equivalents in Spark's Kafka connector.
CONNECTOR_COLUMN_NAMES = {
    "msg_key": "key",
    "msg_value": "value",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}


@dataclass(frozen=True)
class RecordedSource:
    """A Parquet file or directory, read in place with columns renamed to match the live feed."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.withColumnsRenamed(CONNECTOR_COLUMN_NAMES)

    def read_stream(self) -> DataFrame:
        # File streams require a directory or glob. Use a glob so the path can be a single file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self.schema).options(
            **get_batch_limit_options(self.spark)
        )
        return reader.parquet(f"{parent}{separator}{{{name}}}").withColumnsRenamed(
            CONNECTOR_COLUMN_NAMES
        )


def open_recorded_source(
    spark: SparkSession, data_dir: str, table_name: str
) -> RecordedSource:
    """Return a source for a table in ``data_dir``, inferring the schema for unknown feeds."""
    path = f"{data_dir.rstrip('/')}/{table_name}.parquet"
    return RecordedSource(
        spark, path, STORED_SCHEMAS.get(table_name) or spark.read.parquet(path).schema
    )
