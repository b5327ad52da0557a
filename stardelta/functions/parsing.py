"""Strict parsers for text file fields. Malformed numbers become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def parse_decimal(field: Column) -> Column:
    """Parse a finite double. A plain cast would also accept 'NaN', 'Infinity' and '4d'."""
    value = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def empty_to_null(field: Column) -> Column:
    """Replace an empty string with null."""
    return when(field != "", field)


def is_blank(line: Column) -> Column:
    """Return true where the line is empty or contains only spaces."""
    return trim(line) == ""
