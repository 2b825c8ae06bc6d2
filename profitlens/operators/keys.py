"""Dense, repeatable surrogate keys at scale.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id`` has gaps. Instead the rows are range-partitioned
and sorted on the key order (one distributed sort), each row is tagged with
its partition number and its position inside that partition, and the tagged
rows are materialised once so that sampled range bounds cannot change between
evaluations. A key is then the row's position plus the number of rows in all
earlier partitions. The per-partition counts have one entry per partition
(bounded by the partition count, not the data), so they are gathered once and
shipped to the tasks as an array literal: numbering is then a plain
projection over the stored rows, with no join, and the total row count is
known without another pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profitlens.operators.packing import packed, unpacked, unpacked_columns
from profitlens.operators.workspace import materialize

_PART = "_key_part"
_POS = "_key_pos"


def dense_key(df: DataFrame, order_by: list[str], key: str, label: str | None = None) -> tuple[DataFrame, int]:
    """Prepend ``key`` numbering the rows 1..n without gaps in ascending ``order_by``; also return n.

    NULLs sort first and strings compare by code point. Rows equal in every
    ordering column get consecutive keys in an unspecified order, so the
    ordering should make rows unique up to identical content. Columns that
    don't order the rows are packed while rows move; packed ones are stored unpacked.
    """
    columns = unpacked_columns(df)
    ordered = packed(df, keep=order_by).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    tagged = ordered.select(
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
        "*",
    )
    stored = materialize(unpacked(tagged, columns), label or f"keyed-{key}")
    sizes = {r[0]: r[1] for r in stored.groupBy(_PART).agg(F.count(F.lit(1))).collect()}
    offsets, total = [], 0
    for part in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += sizes.get(part, 0)
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offset = F.lit(offsets or [0]).cast("array<bigint>")[F.col(_PART)]
    keyed = stored.select((offset + position + F.lit(1)).cast("long").alias(key), *columns)
    return keyed, total


def with_dense_key(df: DataFrame, order_by: list[str], key: str, label: str | None = None) -> DataFrame:
    """``dense_key`` without the row count."""
    return dense_key(df, order_by, key, label)[0]


def ranked_running_total(
    df: DataFrame, order_by: list, value: str, rank: str, running: str, label: str | None = None
) -> tuple[DataFrame, object]:
    """Rank rows 1..n by ``order_by`` and add the running total of ``value`` in that order.

    Returns the ranked rows and the grand total. Rows are range-partitioned
    and sorted once; each stored partition is summed on its own, and the sums
    of all earlier partitions (one entry per partition) are added as an array
    literal, so no step sees more than one partition's rows.
    """
    columns = df.columns
    ordered = df.orderBy(*order_by)
    tagged = ordered.select(
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
        *columns,
    )
    stored = materialize(tagged, label or f"ranked-{rank}")
    stats = {
        r[0]: (r[1], r[2])
        for r in stored.groupBy(_PART).agg(F.count(F.lit(1)), F.sum(value)).collect()
    }
    row_offsets, sum_offsets, rows, total = [], [], 0, None
    for part in range(max(stats) + 1 if stats else 0):
        row_offsets.append(rows)
        sum_offsets.append(str(total if total is not None else 0))
        n, s = stats.get(part, (0, None))
        rows += n
        if s is not None:
            total = s if total is None else total + s
    dtype = stored.schema[value].dataType
    value_type = f"decimal(38,{dtype.scale})" if isinstance(dtype, T.DecimalType) else dtype.simpleString()
    within = Window.partitionBy(_PART).orderBy(_POS)
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    earlier_rows = F.lit(row_offsets or [0]).cast("array<bigint>")[F.col(_PART)]
    earlier_sum = F.lit(sum_offsets or ["0"]).cast(f"array<{value_type}>")[F.col(_PART)]
    ranked = stored.select(
        *columns,
        (earlier_rows + position + F.lit(1)).cast("long").alias(rank),
        (earlier_sum + F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias(
            running
        ),
    )
    return ranked, total
