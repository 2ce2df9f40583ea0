"""Derived columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, NumericType

from weirhouse.functions.numbers import amount_if, checked_multiply
from weirhouse.functions.sql import quoted


def with_scaled_column(
    df: DataFrame, input_col: str, factor: int | float, output_col: str
) -> DataFrame:
    """Add ``input_col * factor`` as ``output_col``, preserving nulls.

    Integers are widened to 64 bits first and never wrap on overflow. A non-numeric column, such as
    one inferred as string because of a single malformed value, is cast to double where possible.
    """
    data_type = df.schema[input_col].dataType
    value = col(quoted(input_col))
    if isinstance(data_type, IntegralType):
        value = value.cast("bigint")
    elif not isinstance(data_type, NumericType):
        value = value.try_cast("double")
    return df.withColumn(output_col, checked_multiply(value, factor))


def with_side_amounts(
    df: DataFrame, label_col: str, amount_col: str, sides: Mapping[str, str]
) -> DataFrame:
    """Add one column per side, holding the amount if the row's label matches and 0 otherwise.

    ``sides`` maps each output column name to its label.
    """
    return df.withColumns(
        {
            name: amount_if(col(label_col), label, col(amount_col))
            for name, label in sides.items()
        }
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df
