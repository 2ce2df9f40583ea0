"""A named streaming job that reads a source, applies a transform and writes to a table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from weirhouse.session import overridden
from weirhouse.sinks.table import Table
from weirhouse.sources.base import Source, get_source_identity, disable_batch_limit
from weirhouse.streaming.tuning import (
    StateSize,
    get_stream_settings,
    get_watermark_settings,
)

log = logging.getLogger(__name__)

BatchCallback = Callable[[DataFrame, int], None]

INPUT_METRIC = "input"


@dataclass(frozen=True)
class StreamJob:
    """The definition of a streaming query. Creating an instance does not start the query.

    The type of ``table`` determines the output mode and how batches are written. For custom logic,
    pass ``on_batch``, which receives each micro-batch and its ID and must write ``table`` and any
    ``side_tables`` itself; ``output_mode`` then determines which rows a batch contains. After a
    failure, the last batch is replayed with the same ID. ``before_start`` is called on every
    start, once the tables exist.

    Batch size limits must never affect results, so a job that sets ``watermarked`` or
    ``depends_on_batches`` processes all available input in a single batch.
    """

    name: str
    source: Source
    transform: Callable[[DataFrame], DataFrame]
    table: Table
    state: StateSize = StateSize.NONE
    watermarked: bool = False
    depends_on_batches: bool = False
    on_batch: BatchCallback | None = None
    output_mode: str | None = None
    side_tables: Sequence[Table] = ()
    before_start: Callable[[], None] | None = None

    @property
    def query(self) -> StreamingQuery | None:
        """The active query with this job's name, or None if it is not running."""
        active_queries = self.table.spark.streams.active
        return next(
            (query for query in active_queries if query.name == self.name), None
        )

    def start(
        self, *, every: str = "0 seconds", count_input: bool = False
    ) -> StreamingQuery:
        """Start the query from its checkpoint, creating any missing tables.

        The query runs until stopped, with ``every`` as its trigger interval. ``count_input`` adds
        the source row count to its progress reports, which prevents predicate pushdown.
        """
        return self._start({"processingTime": every}, count_input)

    def _start(self, trigger: dict, count_input: bool = False) -> StreamingQuery:
        if self.query is not None:
            raise RuntimeError(f"stream {self.name} is already running")
        mode = self.output_mode or self.table.output_mode
        self._bind_checkpoint(
            f"{mode}-mode-on-{get_source_identity(self.source) or 'external-input'}"
        )
        for table in (self.table, *self.side_tables):
            table.create_if_missing()
        if self.before_start is not None:
            self.before_start()

        source_df = self._open_source()
        if count_input:
            source_df = source_df.observe(INPUT_METRIC, count("*").alias("n_rows"))
        writer = (
            self.transform(source_df)
            .writeStream.queryName(self.name)
            .outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.table.checkpoint.path)
        )

        settings = get_stream_settings(
            self.table.spark, self.state, self.table.checkpoint
        )
        if self.watermarked:
            settings |= get_watermark_settings(mode)
        log.info(
            "stream %s starts writing %s in %s mode",
            self.name,
            self.table.sql_name,
            mode,
        )
        with overridden(self.table.spark, settings):
            if self.on_batch is not None:
                return writer.foreachBatch(self.on_batch).start()
            return self.table.attach(writer)

    def catch_up(self) -> None:
        """Process all available input, checkpoint the offsets and stop. Raise on failure."""
        if self.depends_on_batches and self._has_unfinished_batch():
            # Replay the uncommitted batch first: its output may be input for the next batch, and
            # an availableNow run lists its input only once.
            _await_and_stop(self._start({"once": True}))
        _await_and_stop(self._start({"availableNow": True}))
        log.info("stream %s has caught up", self.name)

    def run(self) -> DataFrame:
        """Process all available input and return the output table as a DataFrame."""
        self.catch_up()
        return self.table.read()

    def stop(self) -> None:
        """Stop the query if it is running. An uncommitted batch is replayed on restart."""
        if (query := self.query) is not None:
            query.stop()

    def reset(self) -> None:
        """Stop the query and drop its tables and checkpoint, so it restarts from scratch."""
        self.stop()
        for table in (*self.side_tables, self.table):
            table.drop()

    def _has_unfinished_batch(self) -> bool:
        last_started_id, last_committed_id = (
            max(
                map(
                    int, filter(str.isdigit, (self.table.checkpoint / log_dir).names())
                ),
                default=-1,
            )
            for log_dir in ("offsets", "commits")
        )
        return last_started_id > last_committed_id

    def _open_source(self) -> DataFrame:
        if not (self.watermarked or self.depends_on_batches):
            return self.source.read_stream()
        with disable_batch_limit(self.table.spark):
            return self.source.read_stream()

    def _bind_checkpoint(self, signature: str) -> None:
        """Record the output mode and source signature on first start, and reject later changes.

        Spark would otherwise resume silently, double-counting a rebuilt source or treating
        updated rows as the complete result.
        """
        signature_dir = self.table.checkpoint / "terms"
        if conflicts := set(signature_dir.names()) - {signature}:
            raise RuntimeError(
                f"reset stream {self.name}: it ran in {conflicts.pop()}, not {signature}"
            )
        (signature_dir / signature).make()


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
