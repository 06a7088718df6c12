"""Column expressions for handling NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def is_finite(number: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(number), number).otherwise(0.0)
