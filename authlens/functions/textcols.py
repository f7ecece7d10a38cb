"""Column expressions for display texts and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ('97.0', '1.5e2', '-5').
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_decimal(text: Column) -> Column:
    """Decimal text to double; 'NaN', empty, null and anything else become null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing but white space around it.

    Spark's JSON functions stop reading after the first value. What follows it
    breaks at least one of two wrappings, whatever it is.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    held = F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & listed & held, F.lit(False))


def grouped_int(value: Column) -> Column:
    """Whole number with ',' every three digits: 1234567 -> '1,234,567'."""
    return F.format_number(value.cast("long"), 0)


def fixed(value: Column, decimals: int) -> Column:
    """A double correctly rounded to ``decimals`` places, printed without grouping.

    ``format_number`` rounds the exact binary value half-even, like Python's
    fixed-point formatting; ``format_string('%.1f')`` does not.
    """
    return F.regexp_replace(F.format_number(value.cast("double"), decimals), ",", "")


def percent_text(rate: Column) -> Column:
    """rate x 100, one decimal, then '%': 0.5625 -> '56.2%'."""
    return F.concat(fixed(rate.cast("double") * F.lit(100.0), 1), F.lit("%"))


def none_text(value: Column) -> Column:
    """Text of a value with null printed as 'None'."""
    return F.coalesce(value.cast("string"), F.lit("None"))
