"""Overwrite and upsert sinks for transactional table formats such as Delta.

The format's package must be on Spark's classpath. Plain Parquet supports neither operation; use
the equivalent tables in ``versioned`` and ``logs`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.functions.sql import quoted
from weirhouse.sinks.table import AppendTable


class OverwriteTable(AppendTable):
    """A table that is fully overwritten by the format's own sink on each micro-batch."""

    output_mode = "complete"


class MergeTable(AppendTable):
    """A table that upserts each micro-batch's changed rows by key."""

    output_mode = "update"

    def __init__(self, *args, keys: Sequence[str], null_safe: bool = True, **kwargs):
        super().__init__(*args, **kwargs)
        self.keys = list(keys)
        self.null_safe = null_safe

    def merge_statement(self, source_view: str) -> str:
        """Build the MERGE statement that upserts rows from ``source_view``."""
        operator = "<=>" if self.null_safe else "="
        condition = " AND ".join(
            f"stored.{key} {operator} fresh.{key}" for key in map(quoted, self.keys)
        )
        return (
            f"MERGE INTO {self.sql_name} stored USING {quoted(source_view)} fresh ON {condition} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows. Values are absolute, so replaying a batch is idempotent for matched rows."""
        source_view = f"{self.name}_changes"
        df.createOrReplaceTempView(source_view)
        df.sparkSession.sql(self.merge_statement(source_view))

    def attach(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.foreachBatch(self.write).start()
