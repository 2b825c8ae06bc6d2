"""Exact decimal ratios.

Every report ratio (margin, mean discount, relative change, order share) is a
fraction truncated toward zero to a fixed number of decimals. Spark's decimal
division rounds its quotient to at most 38 digits before any later cast, so a
plain ``num / den`` followed by a cast can round where truncation is wanted.
These helpers instead divide exactly: the scaled numerator minus its
remainder is an exact multiple of the denominator, so the quotient is an exact
integer that only needs to be shifted back by the scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlens.schema import DEFAULT_LOSS_THRESHOLD


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_quotient(num: Column, den: Column, scale: int) -> Column:
    """trunc(num * 10^scale / den) as an exact integral decimal; NULL when den is 0 or NULL."""
    factor = F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    scaled = num * factor
    divisor = F.when(den != 0, den)
    return (scaled - scaled % divisor) / divisor


def truncated_ratio(num: Column | str, den: Column | str, scale: int = 6, precision: int = 38) -> Column:
    """Decimal num / den truncated toward zero to ``scale`` decimals, as decimal(precision, scale).

    NULL when either side is NULL or the denominator is 0. A quotient too
    large for the result type is NULL rather than an error.
    """
    q = _integer_quotient(_as_column(num), _as_column(den), scale).try_cast(f"decimal({precision},0)")
    shifted = q / F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    return shifted.try_cast(f"decimal({precision},{scale})")


def count_ratio(num: Column | str, den: Column | str, scale: int, precision: int) -> Column:
    """Ratio of two integer counts, truncated toward zero, as decimal(precision, scale)."""
    n = _as_column(num).cast("decimal(20,0)")
    d = _as_column(den).cast("decimal(20,0)")
    q = _integer_quotient(n, d, scale).try_cast(f"decimal({precision},0)")
    shifted = q / F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    return shifted.try_cast(f"decimal({precision},{scale})")


def margin(total_profit: Column | str, total_sales: Column | str) -> Column:
    """Aggregate margin: profit over sales, truncated to 6 decimals, NULL when sales sum to 0."""
    return truncated_ratio(total_profit, total_sales, 6, 38)


def decimal_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of non-NULL decimal values, truncated toward zero to 6 decimals; NULL for no values."""
    return truncated_ratio(_as_column(total), _as_column(count).cast("decimal(20,0)"), 6, 38)


def _cents(amount: Column | str) -> Column:
    """A decimal(12,2) amount as its exact number of cents (a long)."""
    hundred = F.lit(100).cast("decimal(3,0)")
    return (_as_column(amount).cast("decimal(12,2)") * hundred).cast("long")


def line_margin(profit: Column | str, sales: Column | str) -> Column:
    """Line margin profit / sales rounded half away from zero to 6 decimals, as decimal(12,6).

    Runs on every fact line, so it avoids wide-decimal division. With both
    amounts in cents (below 10^12 in magnitude), A = |cents(profit)| * 10^6
    fits a long; a floating-point quotient of A by B = |cents(sales)| is off by
    at most one for every margin that fits decimal(12,6), and one exact
    integer correction step (on the remainder A - q * B) makes it the true
    truncated quotient. The remainder then decides the rounding exactly, and
    the result, a whole number of millionths, converts to decimal without
    loss. NULL when either side is NULL, sales is 0, or the margin does not
    fit decimal(12,6).
    """
    p, s = _cents(profit), _cents(sales)
    a = F.abs(p) * F.lit(1_000_000)
    b = F.abs(F.when(s != 0, s))
    guess = F.floor(a.cast("double") / b.cast("double")).cast("long")
    rest = a - guess * b
    q = F.when(rest < 0, guess - 1).when(rest >= b, guess + 1).otherwise(guess)
    rest = a - q * b
    rounded = F.when(rest * 2 >= b, q + 1).otherwise(q)
    signed = F.when((p < 0) != (s < 0), -rounded).otherwise(rounded)
    fits = rounded < F.lit(10**12)
    return F.when(fits, (signed.cast("double") / F.lit(1e6)).cast("decimal(12,6)"))


def loss_threshold(value: str | Decimal | float | int | None = None) -> Column:
    """The extreme-loss threshold as a decimal literal comparable with profit."""
    text = DEFAULT_LOSS_THRESHOLD if value is None else str(Decimal(str(value)))
    return F.lit(Decimal(text)).cast("decimal(12,2)")
