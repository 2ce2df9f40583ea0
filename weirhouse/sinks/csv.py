"""Write CSV folders and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from weirhouse.operators.ordered import running_sum, with_running_aggregates
from weirhouse.sources.csv import CSV_OPTIONS

# Preserve surrounding whitespace and microsecond precision. Instants are written in UTC.
LOSSLESS_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV files, each with a header."""
    df.write.options(**LOSSLESS_CSV_OPTIONS).csv(path, mode="overwrite")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read the output of ``write_csv``. Set ``multi_line`` if values may contain line breaks."""
    reader = spark.read.options(**LOSSLESS_CSV_OPTIONS, mode="FAILFAST", lineSep="\n")
    return reader.csv(path, schema, multiLine=multi_line)


def read_written_csv_in_order(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV folder and add a 1-based ``position``, ordered by file name and then line.

    Rows are numbered within their file split, and only per-split row counts are summed globally.
    """
    df = read_written_csv(spark, path, schema)
    with_split_info = df.select(
        "*",
        struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        lit(1).alias("one"),
    )
    numbered = with_running_aggregates(
        with_split_info, [], "line", col("split"), position=running_sum("one")
    )
    return numbered.select("position", *df.columns)
