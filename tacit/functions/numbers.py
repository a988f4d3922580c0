"""Column arithmetic that handles edge cases: NaN, infinity, division by zero and negative timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

HOUR = 3_600
DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return F.when(is_finite(name), F.col(name)).alias(name)


def floor_div(name: str, divisor: int) -> Column:
    """Divide the named integer column, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.expr(f"{name} div {divisor} - cast({name} % {divisor} < 0 as int)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_epoch_seconds(time: Column, data_type: DataType) -> Column:
    """Convert to Unix epoch seconds, rounded down. Dates and timestamps without a time zone are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return F.unix_seconds(time)
    time_ntz = time.cast("timestamp_ntz")
    midnight_seconds = F.unix_date(time_ntz.cast("date")).cast("bigint") * DAY
    return (
        midnight_seconds
        + F.hour(time_ntz) * HOUR
        + F.minute(time_ntz) * 60
        + F.second(time_ntz)
    )
