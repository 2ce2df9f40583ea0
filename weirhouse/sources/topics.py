"""Message topics backed by a Kafka cluster or a file-based message log.

Both use the schema of Spark's Kafka connector: ``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from weirhouse.settings import SettingsError
from weirhouse.sources.base import is_batch_limit_allowed
from weirhouse.sources.recorded import (
    CONNECTOR_COLUMN_NAMES,
    MESSAGE_LOG_SCHEMA,
    RecordedSource,
)
from weirhouse.storage import Folder

# Kafka's JAAS login module for each password-based SASL mechanism.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

# Sort key that orders messages from earliest to latest.
MESSAGE_ORDER = ("timestamp", "partition", "offset")

_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class TopicSettings:
    """Connection and authentication settings. Set either ``bootstrap_servers`` or ``folder``."""

    name: str = "invoices"
    bootstrap_servers: str | None = None
    folder: str | None = None
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    max_batch_messages: int | None = None

    def __post_init__(self):
        if bool(self.bootstrap_servers) == bool(self.folder):
            raise SettingsError("a topic needs either bootstrap_servers or folder")
        if self.logs_in and not (self.username and self.password):
            raise SettingsError(
                f"{self.security_protocol} needs a username and a password"
            )
        if self.logs_in and self.sasl_mechanism not in _LOGIN_MODULES:
            raise SettingsError(
                f"sasl_mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )

    @property
    def logs_in(self) -> bool:
        """Whether the connection requires a SASL username and password."""
        return bool(self.bootstrap_servers) and self.security_protocol.startswith(
            "SASL"
        )


@dataclass(frozen=True)
class Topic(ABC):
    """A topic that supports batch reads, streaming from the earliest offset, and publishing."""

    spark: SparkSession
    settings: TopicSettings

    @property
    def transport(self) -> str:
        """The transport name (``folder`` or the security protocol), which is safe to log."""
        return "folder" if self.settings.folder else self.settings.security_protocol

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset, without committing offsets."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""

    def publish(self, messages_df: DataFrame) -> int:
        """Publish ``key`` and ``value`` as bytes and return the message count once all are stored.

        File-based topics preserve the input ``timestamp``, if present. Kafka assigns its own.
        """
        observation = Observation()
        binary_cols = {name: col(name).cast("binary") for name in ("key", "value")}
        self._send(
            messages_df.withColumns(binary_cols).observe(
                observation, count("*").alias("n_messages")
            )
        )
        return observation.get["n_messages"]

    @abstractmethod
    def _send(self, messages_df: DataFrame) -> None:
        """Write all messages to the topic, raising an exception on failure."""


class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    connector = "kafka"

    # A hot key skews one Kafka partition; offset ranges of this size spread it across tasks.
    messages_per_task = 2_000_000

    def connection_options(self) -> dict[str, str]:
        """Return the Kafka connection options. They contain the password, so never log them."""
        settings = self.settings
        options = {
            "kafka.bootstrap.servers": settings.bootstrap_servers,
            "kafka.security.protocol": settings.security_protocol,
        }
        if settings.logs_in:
            # Spark redacts option values that contain the word "password" in plans and logs.
            options["kafka.sasl.mechanism"] = settings.sasl_mechanism
            options["kafka.sasl.jaas.config"] = (
                f"{_LOGIN_MODULES[settings.sasl_mechanism]} required "
                f"username={_quote_jaas_value(settings.username)} "
                f"password={_quote_jaas_value(settings.password)};"
            )
        return options

    def read_options(self) -> dict[str, str]:
        """Return connector options for reading the topic from the earliest offset."""
        return {
            **self.connection_options(),
            "subscribe": self.settings.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for idempotent writes acknowledged by all in-sync replicas."""
        return {
            **self.connection_options(),
            "topic": self.settings.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.connector, **self.read_options())

    def read_stream(self) -> DataFrame:
        options = self.read_options()
        if self.settings.max_batch_messages and is_batch_limit_allowed(self.spark):
            options["maxOffsetsPerTrigger"] = str(self.settings.max_batch_messages)
        return self.spark.readStream.load(format=self.connector, **options)

    def _send(self, messages_df: DataFrame) -> None:
        writer = messages_df.select("key", "value").write
        writer.save(format=self.connector, mode="append", **self.write_options())


class FolderTopic(Topic):
    """A topic in a Parquet message log that other topics may share. Only one producer at a time."""

    def read(self) -> DataFrame:
        return self._log().read().filter(col("topic") == self.settings.name)

    def read_stream(self) -> DataFrame:
        return self._log().read_stream().filter(col("topic") == self.settings.name)

    def _send(self, messages_df: DataFrame) -> None:
        """Append messages with one partition per task, starting after the topic's max offset."""
        start_offset = 0
        if Folder(self.spark, self.settings.folder).exists():
            start_offset = self.read().agg(F.max("offset") + 1).first()[0] or 0
        index_in_partition = monotonically_increasing_id().bitwiseAND(
            _ROWS_PER_TASK - 1
        )
        timestamp = (
            col("timestamp")
            if "timestamp" in messages_df.columns
            else current_timestamp()
        )
        entries_df = messages_df.select(
            "key",
            "value",
            lit(self.settings.name).alias("topic"),
            spark_partition_id().alias("partition"),
            (index_in_partition + start_offset).alias("offset"),
            timestamp.alias("timestamp"),
            lit(0).alias("timestampType"),
        )
        stored_names = {
            connector: stored for stored, connector in CONNECTOR_COLUMN_NAMES.items()
        }
        entries_df.withColumnsRenamed(stored_names).write.parquet(
            self.settings.folder, mode="append"
        )

    def _log(self) -> RecordedSource:
        return RecordedSource(self.spark, self.settings.folder, MESSAGE_LOG_SCHEMA)


def open_topic(spark: SparkSession, settings: TopicSettings) -> Topic:
    """Return the topic for the given settings. No connection is made until it is used."""
    return (FolderTopic if settings.folder else KafkaTopic)(spark, settings)


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
    return f'"{escaped}"'
