"""Compact the small files written by a stream into fewer, larger files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    pmod,
    xxhash64,
)

from weirhouse.operators.merging import join_on_keys
from weirhouse.sinks.versioned import SnapshotTable
from weirhouse.storage import materialize

FILE_PATH_COLUMN = "_metadata.file_path"


def compact(
    df: DataFrame, target: SnapshotTable, period: Column, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Overwrite ``target`` with the file scan ``df``, compacted into files of one period each.

    ``df`` may read from the target, as the new files are committed only once all are written. The
    number of files, and therefore tasks, per period scales with its row count, capped at its
    original file count. Returns each ``period`` with its ``n_rows`` and ``files_before``.
    """
    # Salt by source position rather than content, so that identical rows are also spread out.
    salted = df.select(
        "*",
        period.alias("period"),
        col(FILE_PATH_COLUMN).alias("_file"),
        xxhash64(FILE_PATH_COLUMN, "_metadata.row_index").alias("_place"),
    )
    period_stats = salted.groupBy("period").agg(
        count("*").alias("n_rows"), count_distinct("_file").alias("files_before")
    )
    period_stats = materialize(period_stats, "compaction")
    target_file_count = least("files_before", ceil(col("n_rows") / rows_per_file))
    file_counts = period_stats.select("period", target_file_count.alias("_n_files"))
    n_partitions = file_counts.agg(F.sum("_n_files")).first()[0] or 1

    with_file_counts = join_on_keys(
        salted.drop("_file"), file_counts, ["period"], "inner"
    )
    repartitioned = with_file_counts.repartition(
        n_partitions, "period", pmod("_place", "_n_files")
    )
    target.write_grouped(repartitioned, "period")
    return period_stats
