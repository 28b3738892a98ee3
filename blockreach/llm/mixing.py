"""Mixing sources to target weights by entropy balancing, in DataFrame operations alone.

Each source is to give a set number of words. Among all ways to weight its
documents so that they do, entropy balancing takes the one nearest to equal
weights. By convex duality the weights are an exponential tilt of the document's
size, bent so that none exceeds the most copies allowed, with one multiplier per
source; Newton's method finds the multipliers, one distributed sum per step.

The weights are then rounded to whole copies. All sums run over counts of
documents by source and size, so a source that holds a third of all rows costs
no more than others; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockreach.llm.tables import stored
from blockreach.session import read_table

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Target of each source (source, source_size): its share by weight of all words, at most ``most`` times its own.

    Sources take the weights in turn by code point, null last. What a source
    can't take is shared out again among the others.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    sources = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))), "mixing-sources")
    full, level = F.lit(False), 0.0
    while True:
        total, taken, open_weight, n = sources.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("source_size") * most)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))), F.sum(full.cast("int"))).first()
        if not open_weight or (total - taken) / open_weight == level:
            break
        level = (total - taken) / open_weight
        full = F.col("source_size") * most <= F.col("weight") * level
    target = F.when(full, F.col("source_size") * most).otherwise(F.col("weight") * level).cast("double")
    return sources.select("source", "source_size", target.alias("target"))


def balanced_rates(cells: DataFrame, targets: DataFrame, most: int, steps: int = 30) -> DataFrame:
    """``cells`` (source, size, n) with the rate at which documents of that size are to be taken."""
    mean = cells.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = targets.join(mean, targets["source"].eqNullSafe(mean["source"])).select(
        targets["source"], "target", "source_size", "mean", F.lit(0.0).alias("tilt"), F.lit(-200.0).alias("low"), F.lit(200.0).alias("high"))
    state = stored(state, "mixing-tilt")
    full = F.col("target") >= F.col("source_size") * most

    def tilted(state: DataFrame) -> DataFrame:
        s = state.withColumnRenamed("source", "owner")
        rate = F.when(full, F.lit(float(most))).otherwise(most / (1 + (most - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
        return cells.join(s, F.col("source").eqNullSafe(F.col("owner"))).withColumn("rate", rate)

    for _ in range(steps):
        words = F.col("n") * F.col("size")
        sums = tilted(state).groupBy("source").agg(
            *(F.first(c).alias(c) for c in ("target", "source_size", "mean", "tilt", "low", "high")),
            F.sum(words * F.col("rate")).alias("given"),
            F.sum(words * F.col("rate") * (1 - F.col("rate") / most) * F.col("size") / F.col("mean")).alias("slope"))
        over = F.col("given") > F.col("target")
        sums = sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.try_divide(F.col("given") - F.col("target"), F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        gap = F.when(full, F.lit(0.0)).otherwise(F.abs(F.try_divide(F.col("given") - F.col("target"), F.col("target"))))
        state = stored(sums.withColumn("gap", gap).withColumn(
            "tilt", F.when(gap < 1e-4, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)).drop("given", "slope"), "mixing-tilt")
        if (state.agg(F.max("gap")).first()[0] or 0) < 1e-4:
            break
    return tilted(state.drop("gap")).select("source", "size", "n", "rate", "target")


def whole_copies(rates: DataFrame, most: int, repairs: int = 4) -> DataFrame:
    """Copies that all documents of a source and size get together, so that each source's words meet its target.

    Running sums of the rates, from long to short documents, are rounded; then
    what is still missing or too much is settled by single documents, the largest
    that fit first.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"))
    running = F.sum(F.col("n") * F.col("rate")).over(order)
    steps = F.floor(running + 0.5) - F.floor(running - F.col("n") * F.col("rate") + 0.5)
    cells = stored(rates.select("source", "size", "n", "target", F.least(F.greatest(steps, F.lit(0)), F.col("n") * most).alias("copies")), "mixing-copies")
    for _ in range(repairs):
        missing = cells.groupBy("source").agg(F.round(F.first("target") - F.sum(F.col("copies") * F.col("size"))).cast("long").alias("missing"))
        missing = missing.withColumnRenamed("source", "owner")
        spare = F.when(F.col("missing") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") <= F.abs("missing")) & (spare > 0)
        best = cells.join(missing, F.col("source").eqNullSafe(F.col("owner"))).where(fits).groupBy("owner").agg(
            F.max(F.struct("size", F.least(spare, F.floor(F.abs("missing") / F.col("size"))).alias("by"), F.signum("missing").cast("long").alias("sign"))).alias("best"))
        here = F.col("source").eqNullSafe(F.col("owner")) & (F.col("size") == F.col("best.size"))
        change = F.coalesce(F.col("best.by") * F.col("best.sign"), F.lit(0))
        cells = stored(cells.join(best, here, "left").select("source", "size", "n", "target", (F.col("copies") + change).alias("copies")), "mixing-copies")
    return cells


def _draw(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, broadcast_cells: int = 1_000_000) -> DataFrame:
    """``docs`` with the number of copies that a mix by ``weights`` takes of each.

    ``docs`` needs doc_id, source and text. Adds size (words), source_size,
    target (of its source) and copies (0 to ``most``); columns with these names
    are replaced, all others pass through. Null texts have size 0. Documents
    without words count for nothing and are taken once. A null source is a source.
    Which documents of a size get the odd copy is decided by a hash of doc_id, so
    reruns agree, and rows that repeat a doc_id are treated alike.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("source", size.alias("size"), _draw(F.col("doc_id")).alias("draw")), "mixing-rows")
    cells = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing-cells")
    targets = stored(source_targets(cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most), "mixing-targets")
    cells = cells.where("size > 0")
    copies = whole_copies(balanced_rates(cells, targets, most), most).select(
        F.col("source").alias("cell_source"), F.col("size").alias("cell_size"), F.floor(F.col("copies") / F.col("n")).alias("base"), (F.col("copies") % F.col("n")).alias("odd"))

    # The odd copies go to the smallest draws: find the last of them. Draws are
    # ranked within slices, so no task gets all documents of a common size.
    same = F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("size") == F.col("cell_size"))
    drawn = rows.join(copies.where("odd > 0"), same).select("cell_source", "cell_size", "odd", "draw", F.shiftright("draw", 48).alias("slice"))
    key = ["cell_source", "cell_size"]
    slices = drawn.groupBy(*key, "slice").agg(F.count(F.lit(1)).alias("held"))
    slices = slices.withColumn("before", F.sum("held").over(Window.partitionBy(*key).orderBy("slice")) - F.col("held")).select(
        F.col("cell_source").alias("s"), F.col("cell_size").alias("z"), F.col("slice").alias("p"), "held", "before")
    last = drawn.join(slices, F.col("cell_source").eqNullSafe(F.col("s")) & (F.col("cell_size") == F.col("z")) & (F.col("slice") == F.col("p")))
    last = last.where("odd > before and odd <= before + held").withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy(*key, "slice").orderBy("draw")))
    last = last.where("rank = odd").select(F.col("cell_source").alias("s"), F.col("cell_size").alias("z"), F.col("draw").alias("last"))
    copies = copies.join(last, F.col("cell_source").eqNullSafe(F.col("s")) & (F.col("cell_size") == F.col("z")), "left")
    owner = targets.withColumnRenamed("source", "s2")
    plan = cells.union(targets.select("source", F.lit(0).alias("size"), F.lit(0).alias("n"))).join(copies, same, "left").join(owner, F.col("source").eqNullSafe(F.col("s2")))
    plan = stored(plan.select(F.col("source").alias("cell_source"), F.col("size").alias("cell_size"), "source_size", "target", F.coalesce("base", F.lit(1)).alias("base"), "last"), "mixing-plan")
    if plan.count() <= broadcast_cells:
        plan = F.broadcast(plan)
    odd = F.coalesce((_draw(F.col("doc_id")) <= F.col("last")).cast("long"), F.lit(0))
    found = docs.withColumn("size", size).join(plan, same, "left").withColumn("copies", F.col("base") + odd)
    return found.drop("cell_source", "cell_size", "base", "last")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, in words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
