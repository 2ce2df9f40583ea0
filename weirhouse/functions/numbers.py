"""Numeric parsing, and overflow-safe arithmetic that preserves nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    try_multiply,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Types that can be inferred for a string column, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given type, or return null. Numbers must use plain ASCII digits."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL_PATTERN), value)
    return value


def infer_type_rank(text: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits; null for null."""
    integer_rank = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), integer_rank)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )


def get_type_name(rank: Column) -> Column:
    """Map an ``infer_type_rank`` result to its type name. All-null columns default to string."""
    return coalesce(get(lit(list(TYPE_WIDENING_ORDER)), rank), lit("string"))


def checked_multiply(value: Column, factor: int | float) -> Column:
    """Multiply by ``factor``, failing the job on overflow regardless of ANSI mode."""
    error_message = concat(value.cast("string"), lit(f" times {factor} overflows"))
    overflow_error = when(value.isNotNull(), raise_error(error_message))
    return coalesce(try_multiply(value, lit(factor)), overflow_error)


def amount_if(label: Column, target_label: str, amount: Column) -> Column:
    """Return ``amount`` if ``label`` exactly matches ``target_label``, otherwise 0."""
    return when(label == target_label, amount).otherwise(0.0)


def to_hundredths(value: Column | str, exact_places: int = 6) -> Column:
    """Round half up to two decimal places.

    Depending on summation order, a sum of doubles can land just below the rounding midpoint.
    Rounding to ``exact_places`` first removes that floating-point error, so the result does not
    depend on partitioning. Sums with fewer terms allow a higher ``exact_places``.
    """
    return F.round(F.round(value, exact_places), 2)
