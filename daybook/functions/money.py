"""Exact decimal arithmetic.

Spark caps decimal precision at 38 digits and silently reduces the scale to stay within that limit.
These helpers cast their operands so that no result loses scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(23, 8)
RATE_TYPE = DecimalType(14, 8)
TOTAL_TYPE = DecimalType(38, 8)

_CONVERTED_TYPE = DecimalType(30, 8)
_SUMMAND_TYPE = DecimalType(37, 8)
_WHOLE_UNITS_TYPE = DecimalType(23, 0)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def coalesce_one(rate: Column | str) -> Column:
    """Replace a null rate with 1."""
    return F.coalesce(rate, F.lit(1).cast(RATE_TYPE))


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def add_totals(left: Column, right: Column) -> Column:
    """Add two totals, preserving all eight decimal places."""
    return left.cast(_SUMMAND_TYPE) + right.cast(_SUMMAND_TYPE)


def subtract_totals(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, preserving all eight decimal places."""
    return left.cast(_SUMMAND_TYPE) - right.cast(_SUMMAND_TYPE)


def multiply_by_count(amount: Column, count: Column) -> Column:
    """Multiply an amount of up to 21 integer digits by a row count, preserving all eight decimal places."""
    fraction = amount % 1
    factor = count.cast("decimal(16,0)")
    return add_totals(
        subtract_totals(amount, fraction).cast("decimal(21,0)") * factor,
        fraction * factor,
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient."""
    return F.call_function("div", dividend, divisor)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def to_rub(amount: Column, rate_column: str) -> Column:
    """Convert an amount to rubles, rounding once to eight places (half away from zero). A null rate defaults to 1."""
    return F.coalesce(
        (amount.cast(AMOUNT_TYPE) * F.col(rate_column)).cast(_CONVERTED_TYPE),
        amount.cast(_CONVERTED_TYPE),
    )


def total_to_rub(amount: Column, rate_column: str) -> Column:
    """Like ``to_rub``, but for a total that may have too many digits for a single multiplication."""
    fraction = amount % 1
    integer_part = subtract_totals(amount, fraction).cast(_WHOLE_UNITS_TYPE)
    return add_totals(
        integer_part * coalesce_one(rate_column), to_rub(fraction, rate_column)
    )


def is_oversized(*columns: str) -> Column:
    """Check whether any of the columns would overflow the marts' amount type."""
    return F.expr(
        " OR ".join(f"(abs({column}) >= {10**15}) IS TRUE" for column in columns)
    )


def cast_to_amount(column: str) -> Column:
    """Cast a column to the marts' amount type. Overflow raises an error regardless of ANSI mode."""
    overflow_error = f"CASE WHEN {column} IS NOT NULL THEN raise_error('{column} reaches 10^15 in magnitude') END"
    return F.expr(
        f"coalesce(try_cast({column} AS {AMOUNT_TYPE.simpleString()}), {overflow_error})"
    )
