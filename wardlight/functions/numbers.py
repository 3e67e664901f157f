"""Null-aware numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    isnan,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

_PLAIN_DECIMAL = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply before any comparison, because Spark orders NaN above every number."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Cast to double, returning null for NaN or infinite values."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high], preserving nulls and evaluating it only once.

    `least` and `greatest` skip nulls, which would replace a null with a bound. Nulls are therefore encoded as
    NaN, which `greatest` preserves, and the upper bound is applied to the negated value.
    """
    lower_clipped = greatest(coalesce(value, lit(float("nan"))), lit(low))
    return nanvl(-greatest(-lower_clipped, lit(-high)), lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in floating point, which is much cheaper per row than the decimal-based `bround`."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator or null input, as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse a plain signed decimal string as a double. Anything else, including exponents and 'NaN', is null."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def format_decimal(value: Column) -> Column:
    """Format a double without an exponent or trailing zeros ('3', '2.5'). Null is formatted as 'NaN'."""
    zero_normalized = value + 0.0
    formatted = call_function("format_number", zero_normalized, lit("0." + "#" * 24))
    return coalesce(formatted, lit("NaN"))
