"""Choosing sites that together reach the most targets, one after another.

A site's gain only shrinks as others are chosen, so the gain it had in an
earlier round is an upper bound.  Each round counts anew only for the sites with
the highest bounds, and for others just as far as their bounds reach the best gain
found.  Pairs of site and target are stored once and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.session import written


def greedy_sites(pairs: DataFrame, rounds: int, recount: int = 1000) -> list[tuple[int, int]]:
    """(site, gain) of up to ``rounds`` sites, each with the most targets that no earlier one reaches.

    ``pairs`` holds each reached (site, target) once.  Ties go to the least site; it
    ends early when no site gains a target.
    """
    pairs = written(pairs.select("site", "target"), "site-targets")
    bounds = written(pairs.groupBy("site").agg(F.count(F.lit(1)).alias("bound")), "site-bounds")
    served, chosen = None, []

    def gains(sites: DataFrame) -> DataFrame:
        left = pairs.join(sites.select("site"), "site", "left_semi")
        left = left if served is None else left.join(served, "target", "left_anti")
        return written(left.groupBy("site").agg(F.count(F.lit(1)).alias("gain")), "site-gains")

    best = lambda found: found.orderBy(F.desc("gain"), "site").first()
    while len(chosen) < rounds:
        top = bounds.orderBy(F.desc("bound"), "site").limit(recount)
        found = gains(top)
        first = best(found)
        # Any site whose bound reaches that gain may do better, or as well with a lesser number.
        checked = bounds.where(F.col("bound") >= (first["gain"] if first else 1))
        found = gains(checked)
        first = best(found)
        if not first:
            break
        chosen.append((first["site"], first["gain"]))
        new = pairs.where(F.col("site") == first["site"]).select("target")
        served = written(new if served is None else served.union(new).distinct(), "served-targets")
        fresh = checked.select("site").join(found, "site", "left").select("site", F.coalesce("gain", F.lit(0)).alias("gain"))
        bounds = written(bounds.join(fresh, "site", "left").select("site", F.coalesce("gain", "bound").alias("bound")).where("bound > 0"), "site-bounds")
    return chosen
