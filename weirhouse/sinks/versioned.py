"""Atomic, idempotent writes to plain Parquet, and snapshot tables built on them.

Each write goes to a new directory and is committed once Spark writes its ``_SUCCESS`` marker. The
catalog is updated only after the commit, so readers never see partial data and a failed write
leaves the table unchanged. The directory name records the last applied micro-batch ID, which is
used to detect replayed batches. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import re
import threading
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.functions.sql import quoted, to_sql_literal
from weirhouse.sinks.table import Table
from weirhouse.storage import Folder

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-since(\d+)-batch(-?\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A committed write that supersedes all earlier versions numbered ``since`` or higher."""

    number: int
    since: int
    last_batch: int
    folder: Folder


class VersionedTable(Table):
    """A table that stores each write in its own numbered version directory.

    A DataFrame returned by ``read`` is a snapshot of the table. Its files are retained for
    ``keep_for`` after a later version supersedes them.
    """

    def __init__(self, *args, keep_for: timedelta = timedelta(hours=1)):
        super().__init__(*args)
        self.keep_for = keep_for
        self._versions: list[Version] = []
        self._write_lock = threading.RLock()

    @property
    def last_version(self) -> int | None:
        """The latest version number, or ``None`` before the first write."""
        self._open()
        return self._versions[-1].number if self._versions else None

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` at most once per ``batch_id``. Omit the ID for non-streaming writes."""
        with self._write_lock:
            self._open()
            if batch_id is None:
                self._apply(df, self._last_batch)
            elif batch_id > self._last_batch:
                self._apply(df, batch_id)
            elif batch_id == self._last_batch:
                # Evaluate the replayed batch, since Spark only saves state while computing it.
                df.write.format("noop").mode("append").save()
            else:
                raise ValueError(
                    f"{self.name} already holds batch {self._last_batch} but was given batch "
                    f"{batch_id}: reset all tables of the job together"
                )

    def read(self) -> DataFrame:
        # Only the writer may update the catalog; a reader could revert it to a stale version.
        if not self._is_registered and self.spark.catalog.tableExists(self.sql_name):
            self.spark.catalog.refreshTable(self.sql_name)
            return self.spark.table(self.sql_name)
        return super().read()

    def leftovers(self) -> list[Folder]:
        expired_versions = (
            self._outlived(self._stored_versions()) if self._home.exists() else []
        )
        return [*super().leftovers(), *(version.folder for version in expired_versions)]

    def stream_writes(self) -> DataFrame:
        """Stream the rows of every write, with no limit on micro-batch size.

        The stream may also include files from failed writes.
        """
        self._open()
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.data.path, recursiveFileLookup=True)

    def attach(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.foreachBatch(self.write).start()

    def create_if_missing(self) -> None:
        """Discover the committed versions in storage and sync the catalog with them."""
        with self._write_lock:
            stored_versions = self._stored_versions()
            is_current = self._is_registered and stored_versions == self._versions
            if not (is_current and self.spark.catalog.tableExists(self.sql_name)):
                self._versions = stored_versions
                super().create_if_missing()

    @abstractmethod
    def _apply(self, df: DataFrame, batch_id: int) -> None:
        """Commit a single write and publish it to the catalog."""

    @property
    def _last_batch(self) -> int:
        return self._versions[-1].last_batch if self._versions else -1

    def _store(
        self,
        df: DataFrame,
        batch_id: int,
        since: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        version_number = self._versions[-1].number + 1 if self._versions else 0
        since = version_number if since is None else since
        folder = self.data.new_child(
            f"v{version_number:010d}-since{since}-batch{batch_id}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder.path, partitionBy=list(partition_by) or None)
        self._versions.append(Version(version_number, since, batch_id, folder))
        return self._versions[-1]

    def _stored_versions(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.data.names())
        )
        return [
            Version(*map(int, match.groups()), self.data / match[0])
            for match in matches
            if (self.data / match[0] / "_SUCCESS").exists()
        ]

    def _outlived(self, versions: Sequence[Version]) -> list[Version]:
        """Return the versions superseded at least ``keep_for`` ago, based on file timestamps."""
        expired_numbers = set()
        for newer in versions:
            if newer.since < newer.number:
                if (newer.folder / "_SUCCESS").age() < self.keep_for:
                    break
                expired_numbers.update(
                    range(max(newer.since, versions[0].number), newer.number)
                )
        return [version for version in versions if version.number in expired_numbers]

    def _expire(self, versions: Sequence[Version]) -> None:
        for version in versions:
            self._versions.remove(version)
            version.folder.discard()


class SnapshotTable(VersionedTable):
    """A table that is atomically overwritten by each write.

    The latest ``keep`` versions are retained regardless of age; ``None`` retains all versions. Each
    version is a full copy, so older versions have a short retention period.
    """

    output_mode = "complete"

    def __init__(
        self, *args, keep: int | None = 2, keep_for: timedelta = timedelta(minutes=10)
    ):
        super().__init__(*args, keep_for=keep_for)
        self.keep = keep

    def stream_writes(self) -> DataFrame:
        """Stream the current version, with all of its rows in the first micro-batch."""
        self._open()
        return self.spark.readStream.schema(self.schema).parquet(
            self._versions[-1].folder.path
        )

    def write_grouped(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite the table, partitioning its files by the helper column ``partition_col``."""
        with self._write_lock:
            self._open()
            self._apply(df, self._last_batch, [partition_col])

    def _apply(
        self, df: DataFrame, batch_id: int, partition_cols: Sequence[str] = ()
    ) -> None:
        columns = map(quoted, [*self.schema.names, *partition_cols])
        self._store(df.select(*columns), batch_id, since=0, partition_by=partition_cols)
        self._point_at_latest()
        self._expire(self._outlived(self._versions))

    def _outlived(self, versions: Sequence[Version]) -> list[Version]:
        if self.keep is None or len(versions) <= self.keep:
            return []
        return super()._outlived(versions)[: len(versions) - self.keep]

    def _register(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup = true) "
            f"LOCATION {to_sql_literal((self.data / 'empty').make().uri)}"
        )
        if self._versions:
            self._point_at_latest()

    def _point_at_latest(self) -> None:
        location = to_sql_literal(self._versions[-1].folder.uri)
        self.spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION {location}")
