"""Catalog tables backed by Spark's built-in writers, and the lifecycle shared by all tables."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from weirhouse.functions.sql import quoted, to_sql_literal
from weirhouse.schemas import to_struct_type, is_schema_superset
from weirhouse.sources.base import get_batch_limit_options
from weirhouse.storage import Folder

log = logging.getLogger(__name__)

_GENERATION_PATTERN = re.compile(r"generation-(\d+)")


class Table(ABC):
    """Base class for a catalog table and the checkpoint of the single stream that writes to it.

    Data and checkpoint are stored under ``<table_dir>/generation-N``. Dropping the table starts a
    new generation, so both are always reset together. Otherwise, an empty table with a stale
    checkpoint would skip input, and a populated table with a new checkpoint would duplicate it.
    """

    output_mode: str

    def __init__(
        self, table_dir: Folder, database: str, name: str, schema: StructType | str
    ):
        self.spark = table_dir.spark
        self.database = database
        self.name = name
        self.sql_name = f"{quoted(database)}.{quoted(name)}"
        self.schema = to_struct_type(schema)
        self._home = table_dir
        self._current: Folder | None = None
        self._is_registered = False

    @property
    def identity(self) -> str:
        """The table name and generation, used by downstream consumers to detect a rebuild."""
        return f"{self.name}-{self._generation.path.rpartition('/')[2]}"

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint directory holding the offsets and state of the writing stream."""
        return self._generation / "checkpoint"

    @property
    def data(self) -> Folder:
        """The directory holding the table's data files."""
        return self._generation / "data"

    def create_if_missing(self) -> None:
        """Register the table in the catalog, preserving any data from previous runs."""
        self.data.make()
        self._register()
        self._is_registered = True

    def read(self) -> DataFrame:
        """Read the table through the catalog, as any other reader would see it."""
        self._open()
        return self.spark.table(self.sql_name)

    def drop(self) -> None:
        """Drop the table and its checkpoint, if they exist.

        Files from previous runs become obsolete but are left for their owner to delete.
        """
        self._unregister()
        self._current, self._is_registered = None, False
        generation = self._last_generation()
        if generation is not None:
            (self._home / f"generation-{generation + 1}").make()
            old_dir = self._home / f"generation-{generation}"
            if not old_dir.discard():
                log.info("%s is no longer in use and can be deleted", old_dir.path)

    def leftovers(self) -> list[Folder]:
        """Return the table's obsolete directories, which only their owner may delete."""
        old_dirs = (
            self._home / f"generation-{n}" for n in range(self._last_generation() or 0)
        )
        return [folder for folder in old_dirs if folder.exists()]

    @abstractmethod
    def attach(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a configured writer, with this table as its sink."""

    @abstractmethod
    def _register(self) -> None:
        """Register the current generation in the catalog."""

    def _unregister(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def _open(self) -> None:
        if not self._is_registered:
            self.create_if_missing()

    @property
    def _generation(self) -> Folder:
        if self._current is None:
            self._current = (
                self._home / f"generation-{self._last_generation() or 0}"
            ).make()
        return self._current

    def _last_generation(self) -> int | None:
        matches = map(_GENERATION_PATTERN.fullmatch, self._home.names())
        return max((int(match[1]) for match in matches if match), default=None)


class AppendTable(Table):
    """An append-only table that can also serve as a streaming source.

    Write to it either from a single stream or with ``append``, not both: once Spark's file sink has
    written to a directory, readers see only the files listed in the sink's metadata log.
    """

    output_mode = "append"

    def __init__(
        self,
        table_dir: Folder,
        database: str,
        name: str,
        schema: StructType | str,
        *,
        table_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(table_dir, database, name, schema)
        self.table_format = table_format
        self.partition_by = list(partition_by)
        self.options = dict(options or {})

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._open()
        columns = self.spark.table(self.sql_name).columns
        df.select(*map(quoted, columns)).write.insertInto(self.sql_name)

    def read(self) -> DataFrame:
        # Refresh the table because streaming writes add files without updating the catalog.
        self._open()
        self.spark.catalog.refreshTable(self.sql_name)
        return super().read()

    def read_stream(self) -> DataFrame:
        """Stream each existing and newly appended row once."""
        self._open()
        return self.spark.readStream.options(
            **get_batch_limit_options(self.spark)
        ).table(self.sql_name)

    def attach(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return (
            writer.format(self.table_format)
            .options(**self.options)
            .toTable(self.sql_name)
        )

    def _register(self) -> None:
        clauses = [f"({self.schema.toDDL()})", f"USING {quoted(self.table_format)}"]
        if self.options:
            pairs = (
                f"{to_sql_literal(key)} = {to_sql_literal(value)}"
                for key, value in self.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        clauses.append(f"LOCATION {to_sql_literal(self.data.uri)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} {' '.join(clauses)}"
        )


class SchemaEvolvingTable(AppendTable):
    """An append-only Parquet table with additive schema evolution. New fields are null in old rows.

    Existing files and the checkpoint are preserved. The catalog cannot add nested fields, so its
    entry is recreated when the table is first opened with a wider schema.
    """

    def _register(self) -> None:
        if self.spark.catalog.tableExists(self.sql_name):
            existing_schema = self.spark.table(self.sql_name).schema
            if not is_schema_superset(self.schema, existing_schema):
                raise ValueError(
                    f"table {self.name} has fields that the schema drops or retypes"
                )
            if not is_schema_superset(existing_schema, self.schema):
                self._unregister()
        super()._register()


class PartitionedTable(AppendTable):
    """A table for batch jobs that reprocess individual partitions."""

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._open()
        df.select(*map(quoted, self.schema.names)).write.save(
            self.data.path,
            format=self.table_format,
            mode="overwrite",
            partitionBy=self.partition_by,
            partitionOverwriteMode="dynamic",
        )
        self.spark.catalog.recoverPartitions(self.sql_name)

    def read(self) -> DataFrame:
        return super().read().select(*map(quoted, self.schema.names))

    def _register(self) -> None:
        super()._register()
        self.spark.catalog.recoverPartitions(self.sql_name)
