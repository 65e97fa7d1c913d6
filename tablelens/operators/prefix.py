"""Ordered scans that stay distributed: global ranks and running totals within very large groups.

A window partitioned by a key puts the whole key in one task, and a window with no partition puts
the whole table in one task. The helpers here split the work instead:

- :func:`global_rank` sorts with a range partitioning, numbers rows inside each sorted partition and
  adds the row counts of the partitions before it (a table with one row per partition).
- :func:`running_state_and_count` cuts each key's ordered rows into blocks of
  ``block_size`` consecutive positions, scan inside each block (a bounded window), scan the much
  shorter sequence of block summaries, and combine the two. A key holding a third of the table is
  spread over ``rows / block_size`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import shared_dir

BLOCK_SIZE = 4096


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number over the whole table in ``order`` (ties as the sort leaves them).

    ``order`` should make rows unique for a repeatable numbering. The sorted rows with their
    partition and position are checkpointed once, so the per-partition counts and the numbering
    read the same stored sort rather than two evaluations of it.
    """
    shared_dir(df.sparkSession)
    positioned = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    positioned = positioned.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    positioned = positioned.checkpoint(eager=True)
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        positioned.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_pid", "_mid", "_pos", "_offset")
    )


# A step of a two-state machine is written as the pair (state after it when entered in state 0,
# state after it when entered in state 1). Its kind is "constant" when both are equal, "keep" for
# (0, 1) and "flip" for (1, 0). The composition of a run of steps is decided by its last constant
# step and the parity of flips after it, so it is computable with running aggregates.


def _compose_exclusive(df: DataFrame, part: list[str], order: str, s0: str, s1: str, out0: str, out1: str) -> DataFrame:
    """Add the composition of all earlier steps of each partition, as the pair ``(out0, out1)``."""
    w = Window.partitionBy(*part).orderBy(order)
    flip = ((F.col(s0) == 1) & (F.col(s1) == 0)).cast("int")
    const = F.col(s0) == F.col(s1)
    df = df.withColumn("_flip", flip)
    df = df.withColumn("_flips", F.sum("_flip").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_const = F.last(
        F.when(const, F.struct(F.col(s0).alias("v"), F.col("_flips").alias("f"))), ignorenulls=True
    ).over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_last", last_const)
    flips_before = F.col("_flips") - F.col("_flip")
    const_value = F.pmod(F.col("_last.v") + flips_before - F.col("_last.f"), F.lit(2))
    parity = F.pmod(flips_before, F.lit(2))
    df = df.withColumn(out0, F.when(F.col("_last").isNull(), parity).otherwise(const_value).cast("int"))
    df = df.withColumn(out1, F.when(F.col("_last").isNull(), 1 - parity).otherwise(const_value).cast("int"))
    return df.drop("_flip", "_flips", "_last")


def _apply(pair0: Column, pair1: Column, state: Column) -> Column:
    return F.when(state == 0, pair0).otherwise(pair1)


def running_state_and_count(
    df: DataFrame,
    keys: list[str],
    position: str,
    step0: str,
    step1: str,
    counted,
    state_out: str,
    count_out: str,
    *,
    start: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """The state of a two-state machine before each row, and a running count of rows chosen by it.

    Each row is a step given as ``(step0, step1)``: the state after it when entered in state 0 or 1.
    Every key starts in ``start``.
    ``counted(state)`` gives, from a row's state before it, the integer it adds to ``count_out``
    (the inclusive running total within its key). Inside each block both possible block-start
    states are followed at once, so one windowed pass over blocks of rows and one pass over the much
    smaller table of block summaries give both results.
    """
    blocked = df.withColumn("_block", F.floor(F.col(position) / F.lit(block_size)))
    # Without this the rows may still lie together by key, which would put a large key in one task.
    blocked = blocked.repartition(*keys, "_block")
    blocked = _compose_exclusive(blocked, [*keys, "_block"], position, step0, step1, "_e0", "_e1")
    w = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("_c0", F.sum(counted(F.col("_e0"))).over(w)).withColumn(
        "_c1", F.sum(counted(F.col("_e1"))).over(w)
    )
    ends = blocked.groupBy(*keys, "_block").agg(
        F.max_by(F.struct(step0, step1, "_e0", "_e1", "_c0", "_c1"), F.col(position)).alias("_last")
    )
    ends = ends.select(
        *keys,
        "_block",
        _apply(F.col(f"_last.{step0}"), F.col(f"_last.{step1}"), F.col("_last._e0")).alias("_b0"),
        _apply(F.col(f"_last.{step0}"), F.col(f"_last.{step1}"), F.col("_last._e1")).alias("_b1"),
        F.col("_last._c0").alias("_n0"),
        F.col("_last._c1").alias("_n1"),
    )
    ends = _compose_exclusive(ends, keys, "_block", "_b0", "_b1", "_p0", "_p1")
    ends = ends.withColumn("_block_start", _apply(F.col("_p0"), F.col("_p1"), F.lit(start)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    chosen = F.when(F.col("_block_start") == 0, F.col("_n0")).otherwise(F.col("_n1"))
    starts = ends.select(
        *keys, "_block", "_block_start", F.coalesce(F.sum(chosen).over(before), F.lit(0)).alias("_offset")
    )
    joined = blocked.join(starts, [*keys, "_block"])
    return (
        joined.withColumn(state_out, _apply(F.col("_e0"), F.col("_e1"), F.col("_block_start")).cast("int"))
        .withColumn(count_out, F.col("_offset") + _apply(F.col("_c0"), F.col("_c1"), F.col("_block_start")))
        .drop("_block", "_e0", "_e1", "_c0", "_c1", "_block_start", "_offset")
    )
