"""Window patterns that stay balanced when one group holds a large share of rows.

A plain ``Window.partitionBy(customer)`` sends every row of a customer to
one task; with one account holding a third of all requests that task would
hold a third of the data. These helpers split each large group into time
buckets, work inside the buckets, and stitch the buckets together through a
small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task may well sort as a single group; larger groups are split into buckets.
LARGE_GROUP = 100_000


def neighbour_in_group(df: DataFrame, group: str, order: list[str], bucket: Column,
                       values: list[str], out: str, previous: bool = True) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous (or next) row of ``group``.

    Rows are ordered by ``order`` (unique within the group). ``bucket`` must
    be a non-decreasing function of the order (for example the hour or day
    of a time column). Groups of more than :data:`LARGE_GROUP` rows are ranked
    inside (group, bucket); a bucket's first (or last) row takes the edge row of
    the neighbouring bucket, found in a table of one row per (group, bucket), so
    no task ever holds a whole large group. All other groups are dealt out once
    and ranked whole.
    """
    hashed = df.withColumn("_hash", F.xxhash64(group))
    # at most one row for every LARGE_GROUP rows
    large = F.broadcast(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > LARGE_GROUP)
                        .select("_hash", F.lit(True).alias("_large")))
    keyed = hashed.join(large, "_hash", "left").withColumn("_bucket", F.when(F.col("_large"), bucket)).drop("_hash", "_large")
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    step = F.lag if previous else F.lead
    keyed = keyed.withColumn("_inside", step(F.struct(*values)).over(inside))
    carried = [v for v in values if v not in order]
    edge = (F.max if previous else F.min)(F.struct(*order, *carried)).alias("_edge")
    edges = hashed.join(large, "_hash").withColumn("_bucket", bucket).groupBy(group, "_bucket").agg(edge)
    across = Window.partitionBy(group).orderBy("_bucket")
    edges = edges.select(group, "_bucket", step(F.struct(*[F.col(f"_edge.{v}").alias(v)
                                                           for v in values])).over(across)
                         .alias("_across"))
    joined = keyed.join(edges, on=[group, "_bucket"], how="left")
    return joined.withColumn(out, F.coalesce("_inside", "_across")).drop(
        "_bucket", "_inside", "_across")


def previous_in_group(df: DataFrame, group: str, time_col: str, tie_col: str,
                      bucket: Column, out: str = "_previous") -> DataFrame:
    """Add ``out``: ``time_col`` of the row before, within ``group``, by (time, tie)."""
    with_prev = neighbour_in_group(df, group, [time_col, tie_col], bucket, [time_col], "_prev_row")
    return with_prev.withColumn(out, F.col(f"_prev_row.{time_col}")).drop("_prev_row")


def number_in_order(df: DataFrame, order: list[str], name: str = "numero") -> DataFrame:
    """Number rows 1..N without gaps in ``order`` (which must be unique per row).

    The rows are range-partitioned on ``order`` (sampled boundaries split any
    hot value range), sorted inside each partition and tagged with their
    position; the tagged rows are checkpointed so the positions are fixed,
    and each partition's offset comes from a table with one row per partition.
    """
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftrightunsigned(F.col("_pos"), 33)
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    with_part = tagged.select("*", part.alias("_part"), local.alias("_local"))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    # one row per partition: the broadcast side is bounded by the partition count
    numbered = with_part.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_local") + 1).alias(name),
                           *[c for c in df.columns])
