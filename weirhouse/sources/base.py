"""The common source interface, and sources for tables populated by external systems."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.session import overridden

MAX_BATCH_BYTES_KEY = "spark.weirhouse.maxBatchBytes"

_NO_BATCH_LIMIT = "uncut"


class Source(Protocol):
    """A source whose batch and streaming reads return the same rows and schema."""

    def read(self) -> DataFrame: ...

    def read_stream(self) -> DataFrame: ...


def get_source_identity(source: Source) -> str | None:
    """Return an identifier that changes when the source is rebuilt, or ``None`` if it has none."""
    return getattr(source, "identity", None)


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return reader options that limit a file stream's micro-batch size, if set in the session.

    Each batch is checkpointed, so a failure partway through a large backlog repeats only one batch.
    """
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, _NO_BATCH_LIMIT)
    return {} if max_bytes == _NO_BATCH_LIMIT else {"maxBytesPerTrigger": max_bytes}


def disable_batch_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable micro-batch size limits for streams opened within this context."""
    return overridden(spark, {MAX_BATCH_BYTES_KEY: _NO_BATCH_LIMIT})


def is_batch_limit_allowed(spark: SparkSession) -> bool:
    """Return whether a newly opened stream may apply its own micro-batch size limit."""
    return spark.conf.get(MAX_BATCH_BYTES_KEY, None) != _NO_BATCH_LIMIT


@dataclass(frozen=True)
class CatalogSource:
    """An existing append-only catalog table in any format that supports streaming reads."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_stream(self) -> DataFrame:
        return self.spark.readStream.options(
            **get_batch_limit_options(self.spark)
        ).table(self.name)


@dataclass(frozen=True)
class ArrivalTimeSource:
    """A file source wrapper that adds ``arrived_at`` from the file modification time if absent."""

    source: Source

    @property
    def identity(self) -> str | None:
        """The identity of the underlying source."""
        return get_source_identity(self.source)

    def read(self) -> DataFrame:
        return self._stamped(self.source.read())

    def read_stream(self) -> DataFrame:
        return self._stamped(self.source.read_stream())

    @staticmethod
    def _stamped(df: DataFrame) -> DataFrame:
        if "arrived_at" in df.columns:
            return df
        return df.withColumn("arrived_at", col("_metadata.file_modification_time"))
