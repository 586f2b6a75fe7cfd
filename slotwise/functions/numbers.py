"""Sums, ratios and numeric bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.schemas import AMOUNT_SUM_TYPE

MAX_POWER_OF_TWO_BUCKET = 2**62


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_amount(value: Column | str) -> Column:
    """Cast a monetary amount to ``AMOUNT_SUM_TYPE``, replacing null with 0."""
    return zero_if_null(value).cast(AMOUNT_SUM_TYPE)


def sum_amount(value: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, ignoring nulls. Return 0 if there are no non-null values."""
    return to_amount(F.sum(value))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, value)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def power_of_two_bucket(value: Column) -> Column:
    """Round ``value`` down to a power of two, or to 0 if it is less than 1.

    Bit length is exact at bucket boundaries, where a logarithm can round into the wrong bucket.
    """
    int_value = F.least(value, F.lit(MAX_POWER_OF_TWO_BUCKET)).cast("long")
    highest_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(int_value)) - 1
    )
    return F.when(value >= 1, highest_bit).otherwise(0)
