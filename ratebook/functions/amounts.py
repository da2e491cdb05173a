"""Parse amounts from raw text and compute means that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when
from pyspark.sql.types import DecimalType

RATE_TYPE = DecimalType(10, 2)

_MANTISSA = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *+\z"
NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?[0-9]++)? *+\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and spaces. A cast would also accept 'NaN'."""
    return text.rlike(NUMBER_PATTERN)


def to_rate(text: Column) -> Column:
    """Parse text as decimal(10,2), rounding half away from zero. Return null if it is non-numeric or overflows."""
    # A decimal cast cannot handle extreme exponents, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-3, lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e9, text.try_cast(RATE_TYPE)
    )
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast(RATE_TYPE)).when(
        is_number(text), scientific
    )


def to_double(text: Column) -> Column:
    """Parse text as an unrounded double. Return null unless it is a finite number."""
    value = text.try_cast("double")
    return when(is_number(text) & (F.abs(value) < float("inf")), value)


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, returning a double, or null if the count is 0.

    Whole cents are divided in one step, so equal fractions give the same double and ties are preserved.
    """
    return try_divide((total * 100).cast("double"), count.cast("double") * 100)


def mean_rate(rate: Column) -> Column:
    """Average the non-null decimal rates in each group. Spark's `avg` would round to six decimal places."""
    return mean_from_total(F.sum(rate), F.count(rate))
