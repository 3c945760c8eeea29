"""Conversions between decimal strings and numbers. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def to_number(column: str) -> Column:
    """Parse the named string column as a double, allowing scientific notation.

    Spark's cast alone would also accept ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
    """
    cast_expr = f"try_cast(`{column}` AS double)"
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_DECIMAL_PATTERN}' THEN {cast_expr} END"
    )


def to_integer(column: str) -> Column:
    """Parse the named column as a bigint. Empty strings are common, so skip their failing cast."""
    return F.expr(f"CASE WHEN `{column}` != '' THEN try_cast(`{column}` AS bigint) END")


def round_to_integer(number: Column) -> Column:
    """Round a double to the nearest bigint, with ties to even; null if out of range."""
    return F.rint(number).try_cast("bigint")


def to_text(number: Column) -> Column:
    """Serialize a number for the store as a string that round-trips exactly; empty for null."""
    return F.coalesce(number.cast("string"), F.lit(""))
