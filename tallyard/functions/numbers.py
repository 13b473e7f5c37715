"""Integer helpers: unsigned range validation, string parsing and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when

UNSIGNED_MAX = 4_294_967_295


def bigint(value: int | None) -> Column:
    """Return the value as a bigint literal."""
    return lit(value).cast("bigint")


def fits_unsigned(number: Column) -> Column:
    """Check that the number is in the unsigned 32-bit range; null for null input."""
    return number.between(0, UNSIGNED_MAX)


def is_integer_string(text: Column) -> Column:
    """Check that the text is an optional minus sign followed by ASCII digits, ignoring surrounding spaces."""
    return text.rlike(r"\A *-?[0-9]+ *\z")


def parse_integer(text: Column) -> Column:
    """Parse the text as a bigint; null if it is not an integer or would overflow."""
    return when(is_integer_string(text), trim(text).try_cast("bigint"))


def unsigned_problem(number: Column) -> Column:
    """Return the error code ``negative`` or ``too_large`` for a number outside the unsigned range, otherwise null."""
    return when(number < 0, "negative").when(number > UNSIGNED_MAX, "too_large")


def unsigned_text_problem(text: Column) -> Column:
    """Like :func:`unsigned_problem`, but for integer strings of any length; other text returns ``not_a_number``."""
    number = parse_integer(text)
    return (
        when(number.isNotNull(), unsigned_problem(number))
        .when(~is_integer_string(text), "not_a_number")
        .when(text.contains("-"), "negative")
        .when(text.isNotNull(), "too_large")
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
