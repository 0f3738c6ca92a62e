"""Decimal arithmetic on amounts stored as doubles.

Each function interprets doubles as decimal values (0.1 is exactly one tenth) and returns the double nearest
to the exact result. This makes totals independent of row order and keeps values from drifting across a
threshold. Typical amounts take a fast path that rounds off the floating-point error; the rest use Spark's
much slower decimals. Values that do not fit a decimal fall back to the floating-point result.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

# Narrow enough that a product of two factors, or a sum of terms, fits Spark's maximum precision of 38.
_FACTOR_TYPE = "decimal(18,8)"
_TERM, _TERM_LIMIT = "decimal(28,12)", 1e16
# Below this limit, the error of one double operation is far less than half a unit in the eighth decimal place.
_FAST_PATH_LIMIT = 1e6


def finite(number: ColumnOrName) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string (optional sign, digits, optional fraction) as a double; null if malformed."""
    return F.regexp_substr(text, F.lit(r"\A[+-]?\d+(?:\.\d+)?\z")).cast("double")


def _round_to_scale(number: Column, scale: int) -> Column:
    return F.rint(number * 10.0**scale) / 10.0**scale


def _fits_scale(number: Column, scale: int) -> Column:
    return _round_to_scale(number, scale) == number


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    left, right = as_column(left), as_column(right)
    estimate = left * right
    use_fast_path = (
        _fits_scale(left, 4)
        & _fits_scale(right, 4)
        & (F.abs(estimate) < _FAST_PATH_LIMIT)
    )
    exact = F.when(use_fast_path, _round_to_scale(estimate, 8)).when(
        _fits_scale(left, 8) & _fits_scale(right, 8),
        (left.try_cast(_FACTOR_TYPE) * right.try_cast(_FACTOR_TYPE)).cast("double"),
    )
    return F.coalesce(exact, estimate)


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    left, right = as_column(left), as_column(right)
    estimate = left - right
    use_fast_path = (
        _fits_scale(left, 8)
        & _fits_scale(right, 8)
        & (F.abs(left) + F.abs(right) < _FAST_PATH_LIMIT)
    )
    decimal_result = (left.try_cast(_TERM) - right.try_cast(_TERM)).cast("double")
    return F.coalesce(
        F.when(use_fast_path, _round_to_scale(estimate, 8)), decimal_result, estimate
    )


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, times: int = 1
) -> Column:
    """Round ``times * dividend / divisor`` to two decimal places, half away from zero; null for a zero divisor.

    Near a tie, the hundredths are computed by integer division of decimals, because double rounding
    of the quotient can round in the wrong direction.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    estimate = F.try_divide(dividend * (100 * times), divisor)
    near_tie = F.abs(estimate - F.rint(estimate)) > 0.499
    in_range = (F.abs(estimate) < 1e15) & (F.abs(divisor) > 1e-6)
    numerator = F.abs(dividend).try_cast(_TERM)
    denominator = F.abs(divisor).try_cast(_TERM)
    exact = F.signum(estimate) * F.call_function(
        "div", numerator * (200 * times) + denominator, denominator * 2
    )
    # Adding zero turns -0.0 into 0.0.
    return F.coalesce(F.when(near_tie & in_range, exact), F.rint(estimate)) / 100 + 0.0


def exact_sum(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or null if there are none."""
    number = as_column(number)
    decimal_sum = F.sum(number.try_cast(_TERM)).cast("double")
    overflow_sum = F.sum(F.when(F.abs(number) >= _TERM_LIMIT, number))
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def exact_mean(number: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded mean of the non-null values, or null if there are none."""
    return F.try_divide(exact_sum(number), F.count(number))
