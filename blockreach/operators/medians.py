"""Exact medians of many groups of any size, without sorting a group.

Each round cuts the range that holds a group's middle into equal parts and counts
the values in each, with partial sums before the shuffle.  The part with the
middle is the next range, from its least to its greatest value.  A group is done
when its range is a single value, or when its middle two values lie in two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockreach.session import written


def group_medians(df: DataFrame, groups: list[str], value: str, parts: int = 4096) -> DataFrame:
    """One row (groups, rows, median) for each group; the mean of the middle two values of an even number.

    ``value`` must be finite; rows without one are left out.  A null in ``groups`` is
    a value of its own.
    """
    same = lambda a, b: F.expr(" and ".join(f"{a}.{g} <=> {b}.{g}" for g in groups))
    rows = written(df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("v")), "values")
    state = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"))
    # Ranks of the middle two values within the range; the same one twice for an odd number.
    state = state.withColumns({"first": F.expr("(rows + 1) div 2"), "second": F.expr("rows div 2 + 1")})
    state = written(state, "median-ranges")
    found = None
    while True:
        done = state.where("low = high or first is null").select(*groups, "rows", (F.col("low") / 2 + F.col("high") / 2).alias("median"))
        found = done if found is None else found.union(done)
        state = state.where("low < high and first is not null")
        if state.isEmpty():
            return found
        inside = rows.alias("r").join(state.alias("s"), same("r", "s") & F.expr("v between low and high")).select("s.*", "v")
        share = (F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)  # halves can't overflow
        part = F.least(F.floor(share * parts), F.lit(parts - 1))
        counts = inside.groupBy(*groups, "rows", "first", "second", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        order = Window.partitionBy(*groups).orderBy("part")
        counts = counts.withColumns({"upto": F.sum("n").over(order), "next": F.lead("low").over(order)})
        before, split = F.col("upto") - F.col("n"), F.col("second") > F.col("upto")
        middle = counts.where((F.col("first") > before) & (F.col("first") <= F.col("upto")))
        # Two parts: the middle values are the greatest of one and the least of the next.
        state = written(middle.select(
            *groups, "rows", F.when(split, F.col("high")).otherwise(F.col("low")).alias("low"), F.when(split, F.col("next")).otherwise(F.col("high")).alias("high"),
            F.when(~split, F.col("first") - before).alias("first"), F.when(~split, F.col("second") - before).alias("second")), "median-ranges")
