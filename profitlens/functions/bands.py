"""Discount bands used by the discount-effect reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered discount bands: (label, inclusive upper bound). The first band is an
# exact match on zero; the last takes everything else, NULL included. Labels
# use an en dash (U+2013).
DISCOUNT_BANDS: list[tuple[str, str | None]] = [
    ("No Discount", "0"),
    ("0–10%", "0.10"),
    ("10–20%", "0.20"),
    ("20–40%", "0.40"),
    ("40%+", None),
]


def _bound(text: str) -> Column:
    return F.lit(Decimal(text)).cast("decimal(6,3)")


def discount_band(discount: Column | str = "discount") -> Column:
    """Band label of a decimal discount; the first band that holds wins."""
    d = F.col(discount) if isinstance(discount, str) else discount
    (zero_label, zero), *middle, (last_label, _) = DISCOUNT_BANDS
    expr = F.when(d == _bound(zero), F.lit(zero_label))
    for label, upper in middle:
        expr = expr.when(d <= _bound(upper), F.lit(label))
    return expr.otherwise(F.lit(last_label))


def discount_band_rank(band: Column | str = "discount_bucket") -> Column:
    """Sort position 0..4 of a band label."""
    b = F.col(band) if isinstance(band, str) else band
    expr = None
    for i, (label, _) in enumerate(DISCOUNT_BANDS):
        expr = F.when(b == label, F.lit(i)) if expr is None else expr.when(b == label, F.lit(i))
    return expr
