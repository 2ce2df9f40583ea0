"""Start, monitor and stop multiple streaming queries as one application."""

from __future__ import annotations

import itertools
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from weirhouse.session import create_report_df
from weirhouse.streaming.job import INPUT_METRIC, StreamJob

_REPORT_SCHEMA = (
    "query_name string, output_table string, n_input_rows bigint, n_output_rows bigint, "
    "is_active boolean"
)
_LAST_EVENT_TIMEOUT_SECONDS = 60


class StreamFailure(RuntimeError):
    """Raised when a query in a group fails. The original error is chained as the cause."""

    def __init__(self, name: str):
        super().__init__(f"stream {name} failed")
        self.name = name


class StreamGroup:
    """A group of concurrent streaming jobs. List jobs in dependency order, upstream first.

    As a context manager, the group starts on entry and stops on exit, even after a failure. Set
    ``count_input`` to track the input row counts shown by ``report``.
    """

    def __init__(self, jobs: Sequence[StreamJob], count_input: bool = False):
        self.jobs = list(jobs)
        self.queries: dict[str, StreamingQuery] = {}
        self._spark = self.jobs[0].table.spark
        self._counter = _InputCounter() if count_input else None
        self._running = False

    def __enter__(self) -> StreamGroup:
        return self.start()

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def start(self, every: str = "0 seconds") -> StreamGroup:
        """Start all queries to run until stopped. If one fails to start, stop the others."""
        for job in self.jobs:
            if job.query is not None:
                raise RuntimeError(f"stream {job.name} is already running")
        self.queries = {}
        self._running = True
        if self._counter:
            self._spark.streams.addListener(self._counter)
        try:
            for job in self.jobs:
                self.queries[job.name] = job.start(
                    every=every, count_input=bool(self._counter)
                )
        except BaseException:
            self.stop()
            raise
        return self

    def wait_until_caught_up(self) -> None:
        """Block until every query has processed all available input."""
        for name, query in self.queries.items():
            with _wrap_stream_errors(name):
                query.processAllAvailable()

    def serve(self, every: str = "0 seconds", poll_seconds: float = 1.0) -> None:
        """Run all queries until one terminates, then stop the others. Raise if it failed."""
        self.start(every)
        try:
            for name, query in itertools.cycle(self.queries.items()):
                with _wrap_stream_errors(name):
                    if query.awaitTermination(poll_seconds):
                        return
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Run the jobs sequentially, stopping each once it has processed all available input."""
        for job in self.jobs:
            with _wrap_stream_errors(job.name):
                job.catch_up()

    def stop(self) -> None:
        """Stop every query started by this group."""
        if not self._running:
            return
        self._running = False
        for query in self.queries.values():
            query.stop()
        if self._counter:
            try:
                self._counter.wait_for_end(
                    {str(query.runId) for query in self.queries.values()}
                )
            finally:
                self._spark.streams.removeListener(self._counter)

    def reset(self) -> None:
        """Drop every job's tables and checkpoint in reverse dependency order."""
        self.stop()
        for job in reversed(self.jobs):
            job.reset()

    def report(self) -> DataFrame:
        """Return each query's input row count since its last start, table row count and status.

        Input counts come from the observed metrics of committed batches. Rows are counted again
        if a task is recomputed because its output was lost with an executor mid-batch.
        """
        rows = []
        for job in self.jobs:
            query, n_input = self.queries[job.name], None
            if self._counter:
                n_input = self._counter.rows[str(query.runId)]
            n_output = job.table.read().count()
            rows.append((job.name, job.table.name, n_input, n_output, query.isActive))
        return create_report_df(self._spark, rows, _REPORT_SCHEMA)


@contextmanager
def _wrap_stream_errors(name: str) -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as error:
        raise StreamFailure(name) from error


class _InputCounter(StreamingQueryListener):
    """Accumulates input row counts per run, since a query only retains its recent progress."""

    def __init__(self):
        self.rows: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        self.rows[str(event.runId)] = 0

    def onQueryProgress(self, event) -> None:
        if metrics := event.progress.observedMetrics.get(INPUT_METRIC):
            self.rows[str(event.progress.runId)] += metrics["n_rows"]

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def wait_for_end(self, run_ids: set[str]) -> None:
        """Block until a termination event has been received for each run.

        Events arrive asynchronously but in order, so the counts are final at that point.
        """
        with self._changed:
            if not self._changed.wait_for(
                lambda: run_ids <= self._ended, _LAST_EVENT_TIMEOUT_SECONDS
            ):
                raise TimeoutError(
                    "progress events are missing, so input counts would be too low"
                )
