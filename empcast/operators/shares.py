"""How far two distributions of categories lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_shares(values: DataFrame, group: list[str], share: str = "share") -> DataFrame:
    """Share of each ``value`` among the rows of its group; null and '' are both the value ''."""
    counts = (values.select(*group, F.coalesce("value", F.lit("")).alias("value"))
              .groupBy(*group, "value").agg(F.count("*").alias("_n")))
    totals = counts.groupBy(*group).agg(F.sum("_n").alias("_all"))
    return counts.join(totals, group).select(*group, "value", (F.col("_n") / F.col("_all")).alias(share))


def compare_shares(left: DataFrame, right: DataFrame, group: list[str], distance: str) -> DataFrame:
    """Values of either side with both shares, 0 where one is missing, and the group's ``distance``.

    ``left`` and ``right`` come from ``value_shares`` under different share names. The distance is half the sum of
    absolute differences: 0 for equal shares, 1 when no value is common.
    """
    a, b = left.columns[-1], right.columns[-1]
    both = (left.withColumn(b, F.lit(0.0)).unionByName(right.withColumn(a, F.lit(0.0)))
            .groupBy(*group, "value").agg(F.sum(a).alias(a), F.sum(b).alias(b)))
    apart = both.groupBy(*group).agg((F.sum(F.abs(F.col(a) - F.col(b))) / 2).alias(distance))
    return both.join(apart, group)
