"""Safe division (null on a zero divisor) and rounding with exact tie handling."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)

from freightloom.schemas import MONEY_TOTAL

ColumnOrName = Column | str

# Wide enough for any count or money total, with headroom to scale it without precision loss.
_EXACT_DECIMAL_TYPE = "decimal(26,2)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def cast_money_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the type that all reports use for money totals."""
    return as_column(amount).cast(MONEY_TOTAL)


def hundredths(amount: ColumnOrName) -> Column:
    """Convert a shipment amount, margin or day count to integer hundredths; exact to 14 digits."""
    return rint(as_column(amount).cast("double") * 100).cast("long")


def money_sum(amount: ColumnOrName) -> Column:
    """Sum a shipment amount exactly as ``MONEY_TOTAL``, returning 0 if there are no values.

    Spark sums decimals of this precision as big integers, at twice the cost of longs. Instead, the
    amount in paise is split into two 20-bit halves that are summed as longs, which cannot overflow
    in fewer than eight trillion rows.
    """
    paise = hundredths(amount)
    high = F.sum(shiftright(paise, 20))
    low = F.sum(paise.bitwiseAND(2**20 - 1))
    return cast_money_total(
        zero_if_null((high.cast("decimal(20,0)") * 2**20 + low) * Decimal("0.01"))
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double; decimal division can keep as few as six places."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return ratio(as_column(part) * 100, whole)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    *,
    ties_to_even: bool = False
) -> Column:
    """Divide and round to ``scale`` decimal places with HALF_UP, or HALF_EVEN if ``ties_to_even``.

    The operands may have up to two decimal places. The remainder of an integer division determines
    the last digit. This avoids double rounding, which can round a near-tie the wrong way.
    """
    dividend = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * 10**scale
    divisor = as_column(denominator).cast(_EXACT_DECIMAL_TYPE)
    biased_dividend = F.abs(dividend) * 2 + F.abs(divisor)
    doubled_divisor = F.abs(divisor) * 2
    unscaled = call_function("div", biased_dividend, doubled_divisor)
    if ties_to_even:
        unscaled = unscaled - when(
            biased_dividend % doubled_divisor == 0, unscaled % 2
        ).otherwise(0)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return when(divisor != 0, unscaled * sign * lit(Decimal(1).scaleb(-scale)))


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the percentage as shown in KPI reports: one decimal place, rounded with HALF_UP."""
    return rounded_ratio(as_column(part) * 100, whole, 1).cast("double")
