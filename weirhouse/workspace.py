"""Workspaces that hold the tables and checkpoints for a set of jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from weirhouse.functions.sql import quoted, to_sql_literal
from weirhouse.schemas import RAW_MESSAGE_SCHEMA, RAW_PARQUET_OPTIONS, to_struct_type
from weirhouse.settings import SettingsError
from weirhouse.sinks.logs import BatchLog, KeyedTable, IncrementalSumTable
from weirhouse.sinks.table import (
    AppendTable,
    PartitionedTable,
    Table,
    SchemaEvolvingTable,
)
from weirhouse.sinks.transactional import MergeTable, OverwriteTable
from weirhouse.sinks.versioned import SnapshotTable
from weirhouse.storage import Folder, register_cleanup, create_scratch_folder

Schema = StructType | str
UpsertedTable = KeyedTable | MergeTable


class Workspace:
    """A catalog database and the shared root directory that stores its tables.

    Table declarations are lazy: storage and the catalog entry are not accessed until first use.
    ``table_format`` sets the format of the tables that streaming queries write to directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "weirhouse",
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).uri)
        self.database = database
        self.table_format = table_format
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {to_sql_literal(self.root.path)}"
        )
        # Jobs create and drop tables by fixed names, so verify this workspace owns the database.
        location = spark.catalog.getDatabase(quoted(database)).locationUri
        location_uris = {
            Folder(spark, path).uri for path in (location, unquote(location))
        }
        if self.root.path not in location_uris:
            raise SettingsError(
                f"database {database} belongs to {location}, not to {root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace for one run in the cluster's shared checkpoint directory."""
        database = f"weirhouse_{uuid.uuid4().hex[:12]}"
        workspace = cls(spark, create_scratch_folder(spark, "workspace").path, database)
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {quoted(database)} CASCADE")
        )
        return workspace

    def append_table(self, name: str, schema: Schema, **table_options) -> AppendTable:
        """Declare an append-only table that can also serve as a streaming source."""
        table_options.setdefault("table_format", self.table_format)
        return self._table(AppendTable, name, schema, **table_options)

    def widening_table(self, name: str, schema: Schema) -> SchemaEvolvingTable:
        """Declare an append-only Parquet table that can be redeclared with additional fields."""
        return SchemaEvolvingTable(self.root / name, self.database, name, schema)

    def raw_table(self, name: str) -> AppendTable:
        """Declare a table to which loaders append raw messages as ``key`` and ``value`` strings."""
        return self.append_table(name, RAW_MESSAGE_SCHEMA, options=RAW_PARQUET_OPTIONS)

    def replaced_table(self, name: str, schema: Schema) -> Table:
        """Declare a table that is fully overwritten by each micro-batch."""
        if self.table_format == "parquet":
            return self.snapshot_table(name, schema)
        return self._table(OverwriteTable, name, schema, table_format=self.table_format)

    def upserted_table(
        self, name: str, schema: Schema, keys: Sequence[str], null_safe: bool = True
    ) -> UpsertedTable:
        """Declare a table into which each micro-batch's changed rows are upserted."""
        if self.table_format == "parquet":
            return self.keyed_table(name, schema, keys, null_safe=null_safe)
        merge_options = {"keys": keys, "null_safe": null_safe}
        return self._table(
            MergeTable, name, schema, table_format=self.table_format, **merge_options
        )

    def snapshot_table(
        self, name: str, schema: Schema, **table_options
    ) -> SnapshotTable:
        """Declare a Parquet table that is atomically replaced on each write."""
        return self._table(SnapshotTable, name, schema, **table_options)

    def keyed_table(
        self, name: str, schema: Schema, keys: Sequence[str], **table_options
    ) -> KeyedTable:
        """Declare a Parquet table that supports upserts and deletes by key."""
        return self._table(KeyedTable, name, schema, keys=keys, **table_options)

    def summed_table(
        self, name: str, schema: Schema, keys: Sequence[str], **table_options
    ) -> IncrementalSumTable:
        """Declare a Parquet table of per-key sums that each write increments."""
        return self._table(
            IncrementalSumTable, name, schema, keys=keys, **table_options
        )

    def batch_log(self, name: str, schema: Schema, **table_options) -> BatchLog:
        """Declare a Parquet table whose appends are idempotent across batch replays."""
        return self._table(BatchLog, name, schema, **table_options)

    def partitioned_table(
        self, name: str, schema: Schema, by: Sequence[str]
    ) -> PartitionedTable:
        """Declare a table in which batch jobs overwrite individual partitions."""
        return self._table(PartitionedTable, name, schema, partition_by=by)

    def _table[T: Table](
        self, kind: type[T], name: str, schema: Schema, **options
    ) -> T:
        schema = to_struct_type(schema)
        if name not in self._tables:
            self._tables[name] = kind(
                self.root / name, self.database, name, schema, **options
            )
        table = self._tables[name]
        if type(table) is not kind or table.schema != schema:
            raise ValueError(
                f"table {name} is already declared with another kind or schema"
            )
        return table
