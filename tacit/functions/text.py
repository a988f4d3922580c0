"""Strict number parsing. Malformed input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits only: Spark's casts would also accept surrounding whitespace, "NaN", "inf" and suffixes like "1d".
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer. Returns null if the text is malformed or overflows ``sql_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: Column, sql_type: str = "double") -> Column:
    """Parse a number with an optional sign, decimal point and exponent. Returns null if the text is malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(sql_type))
