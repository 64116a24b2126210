"""Numbering the rows of a sorted report without funnelling it through one task.

A window ``row_number()`` over an unpartitioned order sends every row to a
single task. Here the report is sorted in parallel (range partitioned), each
row gets its position inside its sorted partition, and each partition's
starting offset comes from a prefix sum over the per-partition row counts:
one small row per partition (and group), broadcast back to the rows. The
sorted rows are checkpointed to shared storage once, so the counts and the
rows come from the same materialized sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import reliable_checkpoint

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "line_no", within: str | None = None) -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows 1..n in ``order``.

    With ``within``, numbering restarts at 1 for each value of that column
    (rows are sorted by it first).
    """
    keys = ([F.col(within).asc_nulls_first()] if within else []) + list(order)
    ranked = reliable_checkpoint(df.orderBy(*keys).withColumn("_id", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_id", _POSITION_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit(_POSITION_MASK))
    )
    group = [within] if within else []
    counts = ranked.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias("_ogroup") for g in group],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    match = F.col("_part") == F.col("_opart")
    if within:
        match = match & F.col(within).eqNullSafe(F.col("_ogroup"))
    numbered = ranked.join(F.broadcast(offsets), match)
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, line_no).drop("_id", "_part", "_pos", "_opart", "_ogroup", "_first", "_offset")
