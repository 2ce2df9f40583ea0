"""Utilities for managing directories and intermediate results on shared cluster storage."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_made_in_this_run: set[str] = set()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the recursive size of the directory in bytes, or 0 if it does not exist."""
        file_system, path = self._hadoop()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def age(self) -> timedelta:
        """Return the time elapsed since the file at this path was last modified."""
        file_system, path = self._hadoop()
        modified_ms = file_system.getFileStatus(path).getModificationTime()
        return timedelta(milliseconds=max(0, 1000 * time.time() - modified_ms))

    def lines(self) -> list[str]:
        """Read the file at this path into memory and return its lines. Use for small files only."""
        file_system, path = self._hadoop()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def make(self) -> Folder:
        """Create the directory if it does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            file_system.mkdirs(path)
            _made_in_this_run.add(self.path)
        return self

    def new_child(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory owned by this run, without creating it."""
        child = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        _made_in_this_run.add(child.path)
        return child

    def rename(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        file_system, path = self._hadoop()
        if not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> bool:
        """Delete the directory if this run created it, and return whether it was deleted.

        Pre-existing directories are skipped, so a reset or cleanup with a misconfigured path
        cannot cause data loss.
        """
        if self.path not in _made_in_this_run:
            return False
        file_system, path = self._hadoop()
        file_system.delete(path, True)
        _made_in_this_run.discard(self.path)
        return True

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A fresh folder below the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out. On a cluster a machine's temporary folder
    would be invisible to the other machines and lost with its own.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weirhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    folder = Folder(spark, root).new_child(f"weirhouse-{purpose}")
    register_cleanup(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and workspaces this thread created in the block.

    Report DataFrames read from these locations, so consume or save them inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register ``cleanup`` to run when the enclosing ``scratch_scope``, if any, exits."""
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(cleanup)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
