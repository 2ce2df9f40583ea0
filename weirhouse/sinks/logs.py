"""Appends and upserts on plain Parquet, with write cost proportional to batch, not table, size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit, struct, when
from pyspark.sql.types import StructType

from weirhouse.functions.sql import quoted, to_sql_literal
from weirhouse.sinks.versioned import Version, VersionedTable

DELETED_COLUMN = "_deleted"
VERSION_COLUMN = "_version"


class BatchLog(VersionedTable):
    """An append-only table for streams that write from ``on_batch``.

    Each write is a partition of ``<name>_log``, and the view ``<name>`` exposes the live ones.
    Once there are ``fold_after`` live partitions, the newer ones are compacted into one to bound
    read cost; ``None`` disables compaction. Setting ``sorted_by`` lets filters on that column skip
    most Parquet pages.
    """

    output_mode = "append"

    def __init__(
        self, *args, fold_after: int | None = 24, sorted_by: str | None = None, **kwargs
    ):
        super().__init__(*args, **kwargs)
        self.fold_after = fold_after
        self.sorted_by = sorted_by
        self._log_name = f"{quoted(self.database)}.{quoted(self.name + '_log')}"

    def last_write(self) -> DataFrame:
        """Return the rows of the latest write, or an empty DataFrame before the first write."""
        self._open()
        writes = [
            version for version in self._versions if version.since == version.number
        ]
        if not writes:
            return self.log().drop(VERSION_COLUMN)
        return self.spark.read.schema(self._stored_schema).parquet(
            writes[-1].folder.path
        )

    def rewrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table outside the stream. ``df`` may read from this table."""
        with self._write_lock:
            self._open()
            output_df = self._in_order(
                df.select(*map(quoted, self._stored_schema.names))
            )
            self._show([self._store(output_df, self._last_batch, since=0)])

    def log(self) -> DataFrame:
        """Return all stored rows, with the ``_version`` of their write or compaction."""
        self._open()
        return self.spark.table(self._log_name).filter(_version_predicate(self._live))

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    @property
    def _view_columns(self) -> list[str]:
        return [quoted(name) for name in self.schema.names]

    @property
    def _live(self) -> list[Version]:
        """The versions that have not been superseded, oldest first."""
        live_versions, superseded_from = [], math.inf
        for version in reversed(self._versions):
            if version.number < superseded_from:
                live_versions.append(version)
                superseded_from = version.since
        return live_versions[::-1]

    def _apply(self, df: DataFrame, batch_id: int) -> None:
        if self.fold_after is not None and len(self._live) >= self.fold_after:
            self._fold(df.sparkSession)
        output_df = df.select(*map(quoted, self._stored_schema.names))
        self._show([self._store(self._in_order(output_df), batch_id)])

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df

    def _fold(self, session: SparkSession) -> None:
        """Compact the newer half, plus each preceding version no larger than all later ones combined.

        A large partition is rewritten only once as much newer data has accumulated, which limits
        write amplification. ``session`` is the writer's, which has the table's file settings.
        """
        self._expire_folded()
        live_versions = self._live
        sizes = [version.folder.size() for version in live_versions]
        start = (len(live_versions) - 1) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = session.sql(self._combined_sql(live_versions[start:], is_whole=start == 0))
        self._show(
            [
                self._store(
                    self._in_order(df),
                    self._last_batch,
                    since=live_versions[start].since,
                )
            ]
        )

    def _expire_folded(self) -> None:
        if expired := self._outlived(self._versions):
            partitions = ", ".join(map(_partition_clause, expired))
            self.spark.sql(f"ALTER TABLE {self._log_name} DROP IF EXISTS {partitions}")
            self._expire(expired)

    def _combined_sql(self, versions: Sequence[Version], is_whole: bool) -> str:
        """Build the SQL that merges ``versions``. ``is_whole`` means no version precedes them."""
        return f"SELECT * EXCEPT ({VERSION_COLUMN}) FROM {self._log_name} WHERE {_version_predicate(versions)}"

    def _show(self, new_versions: Sequence[Version]) -> None:
        """Register versions in the catalog. Readers see them only once the view is replaced."""
        if new_versions:
            partition_specs = (
                f"{_partition_clause(version)} LOCATION {to_sql_literal(version.folder.uri)}"
                for version in new_versions
            )
            self.spark.sql(
                f"ALTER TABLE {self._log_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        columns = ", ".join(self._view_columns)
        merged_sql = self._combined_sql(self._live, is_whole=True)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} AS SELECT {columns} FROM ({merged_sql})"
        )

    def _register(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log_name} "
            f"({self._stored_schema.toDDL()}, {VERSION_COLUMN} bigint) USING parquet "
            f"PARTITIONED BY ({VERSION_COLUMN}) LOCATION {to_sql_literal(self.data.uri)}"
        )
        self._show(self._live)

    def _unregister(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._log_name}")


class KeyedTable(BatchLog):
    """A merge-on-read table that supports upserts and deletes by key.

    A write stores only its own rows, at most one per key; a row with ``_deleted`` set to true is
    a tombstone for its key. The view exposes the latest row for each key.

    With ``null_safe=False`` keys match by plain SQL equality: a row with a null key is always
    inserted and never updated.
    """

    output_mode = "update"

    def __init__(self, *args, keys: Sequence[str], null_safe: bool = True, **kwargs):
        super().__init__(*args, **kwargs)
        self.keys = list(keys)
        self.null_safe = null_safe

    def changes(self) -> DataFrame:
        """Return the change log: each stored row with its ``change`` and the key's ``previous`` row.

        A change is an 'insert', 'update' or 'delete', and null is treated as a single key. Even a
        hot key has at most one row per write. Compaction collapses the writes that it covers.
        """
        current_row = when(
            ~col(DELETED_COLUMN), struct(*map(quoted, self.schema.names))
        )
        change_type = (
            when(col(DELETED_COLUMN), "delete")
            .when(col("previous").isNull(), "insert")
            .otherwise("update")
        )
        previous_row = lag(current_row).over(
            Window.partitionBy(*self.keys).orderBy(VERSION_COLUMN)
        )
        return (
            self.log()
            .withColumn("previous", previous_row)
            .withColumn("change", change_type)
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add(DELETED_COLUMN, "boolean")

    def _apply(self, df: DataFrame, batch_id: int) -> None:
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        super()._apply(df, batch_id)

    def _combined_sql(self, versions: Sequence[Version], is_whole: bool) -> str:
        """Build the SQL that selects the latest row for each key.

        Tombstones must be retained while an older version may still contain their key. The oldest
        version is the largest, so it is filtered with an anti join and never sorted by key.
        """
        latest_sql = oldest_sql = super()._combined_sql(versions[:1], is_whole)
        if len(versions) > 1:
            keys = [quoted(key) for key in self.keys]
            later_sql = f"(SELECT * FROM {self._log_name} WHERE {_version_predicate(versions[1:])}) later"
            equality_op = "<=>" if self.null_safe else "="
            join_condition = " AND ".join(
                f"oldest.{key} {equality_op} later.{key}" for key in keys
            )
            has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
            skip_dedup = "false" if self.null_safe else has_null_key
            latest_sql = f"""
                SELECT * FROM ({oldest_sql}) oldest LEFT ANTI JOIN {later_sql} ON {join_condition}
                UNION ALL
                SELECT * EXCEPT ({VERSION_COLUMN}, _age) FROM (
                    SELECT *, row_number() OVER (
                        PARTITION BY {", ".join(keys)} ORDER BY {VERSION_COLUMN} DESC) AS _age
                    FROM {later_sql} WHERE NOT ({skip_dedup})
                ) WHERE _age = 1
                UNION ALL
                SELECT * EXCEPT ({VERSION_COLUMN}) FROM {later_sql} WHERE {skip_dedup}
            """
        return (
            f"SELECT * FROM ({latest_sql}) WHERE NOT {DELETED_COLUMN}"
            if is_whole
            else latest_sql
        )


class IncrementalSumTable(BatchLog):
    """A table of per-key sums, updated by appending deltas without reading existing rows.

    The view sums each key's deltas and omits keys whose ``count`` nets to zero.
    ``derived`` maps additional view columns to SQL expressions over the sums.
    """

    output_mode = "update"

    def __init__(
        self,
        *args,
        keys: Sequence[str],
        count: str,
        derived: Mapping[str, str],
        **kwargs,
    ):
        super().__init__(*args, **kwargs)
        self.keys = list(keys)
        self._count = count
        self._derived = dict(derived)

    @property
    def _view_columns(self) -> list[str]:
        derived = (f"{sql} AS {quoted(name)}" for name, sql in self._derived.items())
        return [*map(quoted, [*self.keys, self._count]), *derived]

    def _combined_sql(self, versions: Sequence[Version], is_whole: bool) -> str:
        keys = ", ".join(map(quoted, self.keys))
        sum_exprs = ", ".join(
            f"CAST(sum({quoted(name)}) AS {field.dataType.simpleString()}) AS {quoted(name)}"
            for name, field in zip(self.schema.names, self.schema)
            if name not in self.keys
        )
        deltas_sql = super()._combined_sql(versions, is_whole)
        totals_sql = f"SELECT {keys}, {sum_exprs} FROM ({deltas_sql}) GROUP BY {keys}"
        return (
            f"SELECT * FROM ({totals_sql}) WHERE {quoted(self._count)} != 0"
            if is_whole
            else totals_sql
        )


def _partition_clause(version: Version) -> str:
    return f"PARTITION ({VERSION_COLUMN} = {version.number})"


def _version_predicate(versions: Sequence[Version]) -> str:
    numbers = [version.number for version in versions]
    if not numbers:
        return "false"
    if numbers[-1] - numbers[0] + 1 == len(numbers):
        return f"{VERSION_COLUMN} BETWEEN {numbers[0]} AND {numbers[-1]}"
    return f"{VERSION_COLUMN} IN ({', '.join(map(str, numbers))})"
