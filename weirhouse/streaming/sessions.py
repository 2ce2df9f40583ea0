"""Incremental sessionization that handles arbitrarily late data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, timestamp_micros

from weirhouse.functions.times import HOUR, to_micros, get_period_index
from weirhouse.operators.merging import join_on_keys
from weirhouse.operators.sessions import aggregate_partial_sessions, with_session_start
from weirhouse.sinks.logs import DELETED_COLUMN, VERSION_COLUMN, KeyedTable
from weirhouse.streaming.batches import cached

_MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class SessionUpserter:
    """Upserts each micro-batch into a session table keyed by ``keys`` and ``first_time``.

    ``measures`` aggregate input rows, and ``merged_measures`` combine those partial aggregates.
    Spark's built-in session windows either drop late rows or re-emit every session after each
    batch. This class rewrites only sessions the batch may affect and deletes those merged into an
    earlier one. Only the affected hours are read, so the table should be sorted by ``first_time``.
    """

    table: KeyedTable
    keys: Sequence[str]
    time: str
    gap: timedelta
    measures: Sequence[Column]
    merged_measures: Sequence[Column]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = aggregate_partial_sessions(
            batch_df, self.keys, self.time, self.gap, *self.measures
        )
        with cached(partial_sessions_df):
            stored_df = self.sessions_in_reach(partial_sessions_df).withColumn(
                "is_stored", lit(True)
            )
            combined_df = stored_df.unionByName(
                partial_sessions_df.withColumn("is_stored", lit(False))
            )
            sessionized_df = with_session_start(combined_df, self.keys, self.gap)
            self.table.write(self._changes(sessionized_df), batch_id)

    def sessions_in_reach(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return a superset of the stored sessions that the partial sessions extend or merge."""
        # Sessions only grow, so if any stored version passes these filters, the latest does too.
        # The filters can therefore be pushed down to the scan, before selecting the latest version.
        in_range_df = self.table.log().filter(self._is_near(partial_sessions_df))
        matched_df = join_on_keys(
            in_range_df,
            partial_sessions_df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
        )
        latest = max_by(
            struct(*self.table.schema.names, DELETED_COLUMN), VERSION_COLUMN
        ).alias("latest")
        stored_df = matched_df.groupBy(*self.table.keys).agg(latest).select("latest.*")
        return stored_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def _is_near(self, partial_sessions_df: DataFrame) -> Column:
        """Build a filter on time ranges covering the partial sessions, split at the widest gaps."""
        hour_rows = (
            partial_sessions_df.select(get_period_index("first_time", HOUR))
            .distinct()
            .collect()
        )
        hours = sorted(hour for (hour,) in hour_rows)
        indices_by_gap = sorted(
            range(1, len(hours)), key=lambda i: hours[i - 1] - hours[i]
        )
        boundaries = sorted({0, *indices_by_gap[: _MAX_TIME_RANGES - 1], len(hours)})
        predicate = lit(False)
        for start, end in pairwise(boundaries):
            # A partial session spans at most one gap and can merge with a session one gap away.
            lower_bound = timestamp_micros(
                lit(to_micros(hours[start] * HOUR - self.gap))
            )
            upper_bound = timestamp_micros(
                lit(to_micros((hours[end - 1] + 1) * HOUR + 2 * self.gap))
            )
            predicate |= (col("last_time") >= lower_bound) & (
                col("first_time") <= upper_bound
            )
        return predicate

    def _changes(self, sessionized_df: DataFrame) -> DataFrame:
        upserts_df = (
            sessionized_df.groupBy(*self.keys, "session_start")
            .agg(F.max("last_time").alias("last_time"), *self.merged_measures)
            .withColumnRenamed("session_start", "first_time")
            .withColumn(DELETED_COLUMN, lit(False))
        )
        superseded_df = sessionized_df.filter(
            "is_stored AND first_time != session_start"
        )
        tombstones_df = superseded_df.withColumn(DELETED_COLUMN, lit(True))
        return upserts_df.unionByName(tombstones_df.select(upserts_df.columns))
