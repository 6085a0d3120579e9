"""Numeric parsing and floating-point comparison with a tolerance."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Computed values within this tolerance are treated as equal, so floating-point rounding error
# never triggers a signal on a flat series.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def finite_or_null(value: str) -> Column:
    """Cast the value to double, returning null if it is NaN, infinite or non-numeric.

    Spark orders NaN above every number, so apply this before any comparison.
    """
    as_double = f"try_cast({value} AS DOUBLE)"
    return expr(f"CASE WHEN abs({as_double}) < double('Infinity') THEN {as_double} END")


def parse_decimal(text: str) -> Column:
    """Parse a decimal string with an optional sign and exponent as a double, or return null.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation.
    """
    return expr(f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN double({text}) END")


def exceeds(value: str, threshold: str | float) -> Column:
    """Return whether ``value`` is above ``threshold`` beyond tolerance; false if either is null."""
    return expr(f"coalesce(({value}) - ({threshold}) > {TOLERANCE}, false)")


def falls_below(value: str, threshold: str | float) -> Column:
    """Return whether ``value`` is below ``threshold`` beyond tolerance; false if either is null."""
    return exceeds(str(threshold), value)
