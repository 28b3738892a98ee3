"""1-5 scores from average percentile ranks.

For a column with ``n`` rows, a value held by ``k`` rows with ``cum`` rows at
or below it has the average percentile rank ``(2cum - k + 1) / (2n)`` (the
mean of the ranks its ties occupy, divided by ``n``) and the score
``ceil(5 * rank)``, written in exact integer arithmetic as
``(5(2cum - k + 1) + 2n - 1) div 2n``.  A column with at most one distinct
value scores 1 everywhere.  Ties share a score and the lowest value need not
score 1.

Plan: never sort the rows.  Rows collapse to a histogram (value, k) with
map-side partial aggregation, so a value held by a third of the table costs
no more than any other.  Cumulative counts over the histogram come from a
two-level prefix sum: values fall into monotone buckets (64 per doubling of
the magnitude), bucket totals form a table whose size is bounded by the
bucket domain (never by the data), their offsets are broadcast, and the
running sum inside each bucket is a window partitioned by bucket.  The
scored histogram joins back to the rows on the value; Spark's adaptive
execution broadcasts it when its runtime size is small and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUBBUCKETS = 64.0


def _monotone_bucket(v: Column) -> Column:
    """Integer bucket that never decreases as ``v`` grows; about 64 per doubling."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(_SUBBUCKETS))
    return (F.signum(v) * mag).cast("bigint")


def value_ranks(df: DataFrame, value: str) -> DataFrame:
    """Histogram of ``value`` with ``k``, ``cum``, ``n`` and ``distinct``.

    One row per distinct value (null values excluded).
    """
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("k"))
        .withColumn("_bucket", _monotone_bucket(F.col(value)))
    )
    buckets = hist.groupBy("_bucket").agg(
        F.sum("k").alias("_bucket_rows"), F.count(F.lit(1)).alias("_bucket_values")
    )
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(everything).alias("n"),
        F.sum("_bucket_values").over(everything).alias("distinct"),
    )
    within = (
        Window.partitionBy("_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hist.join(F.broadcast(offsets), "_bucket")
        .withColumn("cum", F.col("_offset") + F.sum("k").over(within))
        .drop("_bucket", "_offset")
    )


def rank_score_columns(k: Column, cum: Column, n: Column, distinct: Column) -> tuple[Column, Column]:
    """(average percent rank, 1-5 score) from histogram columns."""
    twice = F.lit(2) * cum - k + F.lit(1)
    pct = twice.cast("double") / (F.lit(2.0) * n)
    raw = F.floor((F.lit(5) * twice + F.lit(2) * n - F.lit(1)) / (F.lit(2) * n))
    score = F.when(distinct <= 1, F.lit(1)).otherwise(
        F.least(F.lit(5), F.greatest(F.lit(1), raw.cast("int")))
    )
    return pct, score.cast("int")


def score_table(df: DataFrame, value: str) -> DataFrame:
    """(value, pct, score) per distinct value of ``value``."""
    ranks = value_ranks(df, value)
    pct, score = rank_score_columns(F.col("k"), F.col("cum"), F.col("n"), F.col("distinct"))
    return ranks.select(value, pct.alias("pct"), score.alias("score"))


def with_quintile_scores(df: DataFrame, columns: dict[str, str],
                         pct_columns: dict[str, str] | None = None) -> DataFrame:
    """Add a score column per ``{value column: score column}``.

    Scores are relative to every row of ``df``; null values get a null score.
    ``pct_columns`` optionally names average-percent-rank columns to add too.
    """
    out = df
    pct_columns = pct_columns or {}
    for value, score_name in columns.items():
        key = f"_v_{value}"
        table = score_table(out.select(F.col(value).alias(key)), key)
        renamed = table.select(
            F.col(key),
            F.col("score").alias(score_name),
            *( [F.col("pct").alias(pct_columns[value])] if value in pct_columns else [] ),
        )
        out = (
            out.withColumn(key, F.col(value))
            .join(renamed, key, "left")
            .drop(key)
        )
    return out


def approx_quintile_scores(df: DataFrame, columns: dict[str, str],
                           quantiles: int = 1000, accuracy: int = 20000) -> DataFrame:
    """Scores from an approximate distribution, found in one aggregation pass.

    The pass (run at once) takes ``quantiles`` evenly spaced approximate quantiles
    of every column; sketches merge map-side. They give four cut values per
    column, so scoring a row is four comparisons. Ties share a score and larger
    values never score lower. The rank error is about
    ``1/quantiles + 1/accuracy``.
    """
    probs = [(i + 0.5) / quantiles for i in range(quantiles)]
    stats = df.agg(*(f(value).alias(f"{name}_{i}") for i, value in enumerate(columns) for name, f in (
        ("marks", lambda v: F.percentile_approx(v, probs, accuracy)), ("least", F.min), ("most", F.max), ("n", F.count)))).first()
    for i, (value, score_name) in enumerate(columns.items()):
        v, score = F.col(value), F.lit(1)
        if stats[f"least_{i}"] != stats[f"most_{i}"]:
            for above in _cuts(v, stats[f"marks_{i}"], stats[f"n_{i}"]):
                score = score + above.cast("int")
        df = df.withColumn(score_name, F.when(v.isNotNull(), score.cast("int")))
    return df


def _cuts(value: Column, marks: list, n: int) -> list[Column]:
    """For each bucket edge, whether the average percent rank of ``value`` lies above it."""
    out = []
    for edge in (0.2, 0.4, 0.6, 0.8):
        above = F.lit(False)
        for mark in sorted({*marks}):
            below, upto = bisect_left(marks, mark), bisect_right(marks, mark)
            if (below + upto) / (2 * len(marks)) + 1 / (2 * n) > edge:
                above = value >= F.lit(mark)
                break
            if upto / len(marks) + 1 / (2 * n) > edge:
                above = value > F.lit(mark)
                break
        out.append(above)
    return out
