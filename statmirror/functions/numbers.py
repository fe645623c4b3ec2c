"""Numeric parsing, arithmetic and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmirror.functions.text import trimmed_match

# Number formats used in the published files.
FOUR_DIGIT_YEAR = "[0-9]{4}"
WHOLE_NUMBER = "-?[0-9]{1,12}"
PLAIN_DECIMAL = WHOLE_NUMBER + r"(?:\.[0-9]{1,3})?"

# Represents every PLAIN_DECIMAL exactly, so sums and ties do not depend on row order.
VALUE_TYPE = "decimal(15,3)"

ANY_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"

# Represents every 64-bit integer exactly, unlike a double.
EXACT_TYPE = "decimal(38,19)"


def parse_year(cell: Column) -> Column:
    """Parse a four-digit year as an integer, ignoring padding; return null for anything else."""
    # Fast path: four bytes that parse as 1000 or more must be digits, so most cells skip the regex.
    year = F.when(F.octet_length(cell) == 4, cell).try_cast("int")
    return F.when(year >= 1000, year).otherwise(
        trimmed_match(cell, FOUR_DIGIT_YEAR).cast("int")
    )


def parse_value(cell: Column) -> Column:
    """Trim and parse a plain decimal exactly; return null for ``-``, ``NaN``, ``1,204.5``, etc."""
    return trimmed_match(cell, PLAIN_DECIMAL).cast(VALUE_TYPE)


def to_number(text: Column, strict: bool = True, data_type: str = "double") -> Column:
    """Parse a number in decimal or scientific notation; ``NaN`` and ``12d`` are invalid.

    Invalid text fails the job if ``strict``, else yields null. Use ``EXACT_TYPE`` for full precision.
    """
    number = trimmed_match(text, ANY_DECIMAL).try_cast(data_type)
    if not strict:
        return number
    parse_error = F.raise_error(F.concat(F.lit("Not a number: "), text))
    return F.when(number.isNull() & text.isNotNull(), parse_error).otherwise(number)


def to_integer(number: Column) -> Column:
    """Cast to a 64-bit integer, truncating toward zero; return null on overflow."""
    return number.try_cast("bigint")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, since decimal division loses precision; return null for a zero divisor."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def has_multiple_values(number: Column) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values."""
    return F.min(number) < F.max(number)


def sample_stddev(number: Column) -> Column:
    """Return a group's sample standard deviation (divisor n - 1), or null if n < 2.

    Identical values yield exactly 0, avoiding floating-point error from merging partial aggregates.
    """
    return F.when(has_multiple_values(number), F.stddev_samp(number)).when(
        F.count(number) > 1, 0.0
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def format_thousands(number: Column, digits: int = 2) -> Column:
    """Format a number with thousands separators, as in ``1,058.33``, rounding half to even."""
    return F.format_number(number, digits)
