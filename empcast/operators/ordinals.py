"""Positions of rows within a group, computed without putting a whole group into one task.

A plain ``row_number()`` window over a group sends every row of the group to one task. Here the
rows are range-partitioned on (group, order) instead, so a large group spans several slices; each
slice is numbered by its own window, and a small table of per-slice counts (at most one row per
group and slice) turns slice-local numbers into group positions. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from empcast.session import ensure_checkpoint_dir


def rank_within(df: DataFrame, part_cols: list[str], order_cols: list[str], out_col: str = "rank",
                num_slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``part_cols`` by ``order_cols``.

    Rows with equal (part, order) values get distinct consecutive positions in an arbitrary order.
    """
    return running_sums(df, part_cols, order_cols, {out_col: F.lit(1)}, num_slices)


def running_sums(df: DataFrame, part_cols: list[str], order_cols: list[str], sums: dict[str, Column],
                 num_slices: int | None = None) -> DataFrame:
    """Add a column for each of ``sums``: its total over a row and all before it within ``part_cols`` by ``order_cols``."""
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in part_cols + order_cols]
    # Range bounds come from a sample that differs between evaluations, and the sliced rows are
    # used twice below; a reliable checkpoint fixes one assignment of rows to slices for both.
    ensure_checkpoint_dir(spark)
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    so_far = Window.partitionBy(*part_cols, "_slice").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.select("*", *[F.sum(value).over(so_far).alias(f"_local_{name}") for name, value in sums.items()])
    totals = sliced.groupBy(*part_cols, "_slice").agg(*[F.sum(value).alias(f"_n_{name}") for name, value in sums.items()])
    w = Window.partitionBy(*part_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*[F.col(c).alias(f"_b_{c}") for c in part_cols], F.col("_slice").alias("_b_slice"),
                          *[F.coalesce(F.sum(f"_n_{name}").over(w), F.lit(0)).alias(f"_base_{name}") for name in sums])
    cond = [local[c].eqNullSafe(bases[f"_b_{c}"]) for c in part_cols] + [local["_slice"] == bases["_b_slice"]]
    return (local.join(bases, on=cond, how="inner")
            .withColumns({name: F.col(f"_base_{name}") + F.col(f"_local_{name}") for name in sums})
            .drop("_slice", "_b_slice", *[f"_b_{c}" for c in part_cols], *[f"_{k}_{name}" for k in ("local", "base") for name in sums]))
