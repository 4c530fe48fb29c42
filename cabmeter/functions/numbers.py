"""Numeric expressions that handle out-of-range input without failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

_INT_LIMIT = 2**31 - 1


def truncated(value: Column) -> Column:
    """Truncate toward zero to an int. Values outside the 32-bit range are clamped instead of overflowing."""
    return (
        when(value > _INT_LIMIT, _INT_LIMIT)
        .when(value < -_INT_LIMIT, -_INT_LIMIT)
        .otherwise(value.cast("int"))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def whole_miles(distance: Column, most: int = _INT_LIMIT) -> Column:
    """Floor a distance to whole miles, capped at ``most``. All negative distances map to -1."""
    return floor(clamp(distance, -1, most)).cast("int")


def has_multiple_values(column: str) -> Column:
    """Aggregate: check for at least two distinct values in a group. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)
