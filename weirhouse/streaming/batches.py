"""Helpers for building ``foreachBatch`` callbacks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from weirhouse.sinks.versioned import VersionedTable
from weirhouse.streaming.job import BatchCallback


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Blocks lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def chain_batch_steps(view_name: str, steps: Sequence[BatchCallback]) -> BatchCallback:
    """Return a callback that caches each batch as a temp view and runs ``steps`` in order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.createOrReplaceTempView(view_name)
            for step in steps:
                step(batch_df, batch_id)

    return process_batch


def make_query_writer(sql: str, table: VersionedTable) -> BatchCallback:
    """Return a callback that writes the result of ``sql`` to ``table`` once per batch."""

    def write_query_result(batch_df: DataFrame, batch_id: int) -> None:
        # The batch's temp view is only visible in the batch's own SparkSession.
        table.write(batch_df.sparkSession.sql(sql), batch_id)

    return write_query_result
