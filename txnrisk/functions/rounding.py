"""Exact decimal sums and half-up rounding of ratios.

Reports round means, sums and rates half up at a fixed number of decimals.
Rounding a floating-point mean can land on the wrong side of a tie (the
double nearest 1.005 lies below it), so money is summed as an exact decimal
and a ratio ``num / den`` is rounded with exact integer division:

    round_half_up(num / den, d) = floor((2 * |num| * 10^d + den) / (2 * den)) / 10^d

with the sign of ``num`` put back afterwards (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and scores carry at most six decimals; 38 digits leave room for sums
# over any realistic number of rows.
EXACT_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(c: Column | str) -> Column:
    """A double (parsed from decimal text) as the exact decimal it was written as.

    Spark converts a double to decimal through its shortest decimal text, so
    25.58 becomes exactly 25.580000.  NaN and out-of-range values give NULL.
    """
    return _col(c).try_cast(EXACT_TYPE)


def round_decimal_half_up(c: Column | str, digits: int) -> Column:
    """Round an exact decimal (or integer) half up; the result is a double."""
    return F.round(_col(c).cast(EXACT_TYPE), digits).cast("double")


def half_up_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, as a double.

    ``num`` is an exact decimal or an integer, ``den`` a count.  NULL when
    either side is NULL or ``den`` is not positive.
    """
    num = _col(num).cast(EXACT_TYPE)
    den = _col(den).cast("decimal(38,0)")
    scale = 10**digits
    twice_scaled = F.abs(num) * F.lit(2 * scale).cast("decimal(38,0)") + den
    quotient = F.call_function("div", twice_scaled, den * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))
