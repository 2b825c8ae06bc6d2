"""A space-filling curve over several keys.

Rows sorted by one column are scattered in all others, so only filters on that column skip files. In the order of
this curve rows that are near in every column stay near, and a file spans a small range of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 12


def curve_place(positions: list[tuple[Column, int]], bits: int = BITS) -> Column:
    """The place of a row whose columns lie between 0 and the given greatest values: their bits in turn, highest first."""
    cells = [F.floor(value * ((1 << bits) - 1) / max(greatest, 1)).cast("bigint") for value, greatest in positions]
    n = len(cells)
    spread = [F.shiftleft(F.getbit(cell, F.lit(i)).cast("bigint"), i * n + n - 1 - k) for k, cell in enumerate(cells) for i in range(bits)]
    return reduce(Column.__add__, spread)
