"""Jobs over the indicator table: reading, scoring, browsing and ranking.

The indicator table has one row per block code with carried attributes
(neighbourhood, stratum, notes) and a count and 1-5 score per amenity layer.
Its previous snapshot is a landed text table (``indicator_snapshot``); the
jobs here read it by column name, rescore it, page through it and rank it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockreach import config, session
from blockreach.functions.numbers import number_or_zero, parse_count, parse_score
from blockreach.operators import paging, ranking, scoring
from blockreach.sources import indicator_csv

NUMERIC = ("sitp_count", "sitp_score", "parques_count", "parques_score")


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous indicator table as landed text; a missing table is an error."""
    path = os.path.join(tables_dir, "indicator_snapshot.parquet")
    if not session.path_exists(spark, path):
        raise FileNotFoundError(f"no indicator table at {path}")
    return spark.read.parquet(path)


def save_snapshot(spark: SparkSession, table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` as a new CSV snapshot folder and return it read back, typed."""
    path = os.path.join(session.new_run_dir(spark, job), "snapshot")
    indicator_csv.write_csv(table, path)
    back = indicator_csv.typed(indicator_csv.read_csv_text(spark, path))
    return back.select(*table.columns)


# ---------------------------------------------------------------- reading

def scan_indicator_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicator_csv.typed(indicator_csv.indicator_text(snapshot(spark, tables_dir)))


def write_indicator_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table as CSV to a new folder and read it back as text."""
    table = indicator_csv.indicator_text(snapshot(spark, tables_dir))
    path = os.path.join(session.new_run_dir(spark, "indicator_csv"), "snapshot")
    indicator_csv.write_csv(table, path)
    return indicator_csv.read_csv_text(spark, path).select(*table.columns)


def number_or_zero_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = snapshot(spark, tables_dir)
    return df.select("mancodigo", *[number_or_zero(F.col(c)).alias(c) for c in NUMERIC])


def indicator_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row as a JSON record with null fields kept."""
    df = indicator_csv.indicator_text(snapshot(spark, tables_dir))
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select("mancodigo", record.alias("record"))


# ---------------------------------------------------------------- scoring

def _values(spark, tables_dir) -> DataFrame:
    df = snapshot(spark, tables_dir)
    return df.select(
        "mancodigo",
        number_or_zero(F.col("sitp_count")).alias("sitp_value"),
        number_or_zero(F.col("parques_count")).alias("parques_value"),
    )


def quintile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts rescored 1-5 by average percentile rank over all rows."""
    out = scoring.with_quintile_scores(
        _values(spark, tables_dir), {"sitp_value": "sitp_score", "parques_value": "parques_score"}
    )
    return out.select("mancodigo", "sitp_value", "sitp_score", "parques_value", "parques_score")


def average_percent_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scoring.with_quintile_scores(
        _values(spark, tables_dir),
        {"sitp_value": "_s1", "parques_value": "_s2"},
        pct_columns={"sitp_value": "sitp_pct", "parques_value": "parques_pct"},
    )
    return out.select("mancodigo", "sitp_value", "sitp_pct", "parques_value", "parques_pct")


def approx_quintile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from one sketch pass instead of an exact histogram."""
    out = scoring.approx_quintile_scores(
        _values(spark, tables_dir), {"sitp_value": "sitp_score", "parques_value": "parques_score"}
    )
    return out.select("mancodigo", "sitp_value", "sitp_score", "parques_value", "parques_score")


def distinct_value_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = snapshot(spark, tables_dir)
    counts = df.agg(*[F.count_distinct(number_or_zero(F.col(c))).alias(c) for c in NUMERIC])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("distinct_values"))
        for c in NUMERIC
    ])).alias("_c")).select("_c.*")
    return stacked.withColumn("constant", F.col("distinct_values") <= 1)


def snapshot_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = snapshot(spark, tables_dir)
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("sitp").alias("layer"), parse_score(F.col("sitp_score")).alias("score")),
        F.struct(F.lit("parques").alias("layer"), parse_score(F.col("parques_score")).alias("score")),
    )).alias("_s")).select("_s.*")
    return stacked.groupBy("layer", "score").agg(F.count(F.lit(1)).alias("rows"))


def validate_snapshot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes held by two or more rows, and whether their carried columns disagree."""
    df = snapshot(spark, tables_dir)
    carried = F.struct(*config.CARRIED_COLUMNS)
    out = df.groupBy("mancodigo").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(carried).alias("variants")
    ).where(F.col("copies") >= 2)
    return out.select(
        "mancodigo", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"),
        (F.col("variants") > 1).alias("conflict"),
    )


# ---------------------------------------------------------------- browsing

def browse(table: DataFrame, limit: int = config.BROWSE_LIMIT_DEFAULT, offset: int = 0,
           min_sitp: int | None = None, min_parques: int | None = None) -> DataFrame:
    """One page of rows passing the bounds, with 1-based position and total.

    The page is ``orderBy(...).offset(o).limit(n)``, which plans as a bounded
    top-k per partition, never a full sort.
    """
    ranking.check_range("limit", limit, 1, config.BROWSE_LIMIT_MAX)
    ranking.check_range("offset", offset, 0)
    typed = table.select(
        "*",
        *[parse_count(F.col(c)).alias(f"_n_{c}") for c in ("sitp_count", "parques_count") if c in table.columns],
    )
    passing = ranking.page_bounds(
        typed, {"_n_sitp_count": min_sitp, "_n_parques_count": min_parques}
    )
    text_cols = [c for c in table.columns]
    order = [F.col(c).asc_nulls_last() for c in text_cols]
    page = passing.orderBy(*order).offset(offset).limit(limit).select(*text_cols)
    total = passing.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    numbered = page.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint").alias("position"),
        *text_cols,
    )
    return numbered.join(F.broadcast(total))


def browse_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = indicator_csv.indicator_text(snapshot(spark, tables_dir))
    return browse(table, limit=200, offset=400, min_sitp=50, min_parques=3)


def publish_block_pages(spark: SparkSession, tables_dir: str, limit: int = config.BROWSE_LIMIT_DEFAULT,
                        folder_pages: int = 1000) -> DataFrame:
    """The indicator table as finished replies of the web service, one for each page.

    A folder holds ``folder_pages`` pages, so a server that looks up an offset opens one of them.
    """
    run_dir = session.new_run_dir(spark, "block_pages")
    table = indicator_csv.indicator_text(snapshot(spark, tables_dir))
    stored = paging.write_sorted(table, os.path.join(run_dir, "sorted"))
    reply = F.struct(F.lit(paging.total_rows(spark, stored)).alias("total"), F.lit(limit).alias("limit"), "offset", "data")
    pages = paging.all_pages(spark, stored, limit).select("offset", "rows", F.to_json(reply, {"ignoreNullFields": "false"}).alias("document"))
    path = os.path.join(run_dir, "pages")
    folder = F.floor(F.col("offset") / (limit * folder_pages)).alias("folder")
    pages.select("*", folder).repartition("folder").write.partitionBy("folder").parquet(path)
    return spark.read.schema(pages.schema).parquet(path)


def filtered_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = indicator_csv.indicator_text(snapshot(spark, tables_dir))
    typed = indicator_csv.typed(table)
    passing = ranking.page_bounds(typed, {"sitp_count": 50, "parques_count": 3})
    return passing.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


# ---------------------------------------------------------------- ranking

def _rankable(table: DataFrame) -> DataFrame:
    """Typed table with absent scores as 0 and absent counts as null."""
    typed = indicator_csv.typed(table)
    fills = {}
    for c in ("sitp_score", "parques_score"):
        if c not in typed.columns:
            fills[c] = F.lit(0).cast("int")
    for c in ("sitp_count", "parques_count"):
        if c not in typed.columns:
            fills[c] = F.lit(None).cast("bigint")
    return typed.withColumns(fills) if fills else typed


_TOP_COLUMNS = ("mancodigo", "sitp_count", "sitp_score", "parques_count", "parques_score")


def top(table: DataFrame, n: int = config.TOP_N_DEFAULT, w_sitp: float = 1.0,
        w_parques: float = 1.0) -> DataFrame:
    """The ``n`` rows with the highest weighted score total, fully ordered."""
    ranking.check_range("n", n, 1, config.TOP_N_MAX)
    df = _rankable(table).withColumn(
        "total_score", ranking.weighted_total({"sitp_score": w_sitp, "parques_score": w_parques})
    )
    order = [F.col("total_score").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _TOP_COLUMNS]
    return ranking.top_n(df, order, n).select("rank", *_TOP_COLUMNS, "total_score")


def top_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top(snapshot(spark, tables_dir), n=10, w_sitp=1.0, w_parques=1.0)


WEIGHT_SETTINGS = (
    (1, 1.0, 1.0),
    (2, 2.0, 1.0),
    (3, 1.0, 2.0),
    (4, 1.0, 0.0),
    (5, 0.0, 1.0),
    (6, 1.0, -1.0),
)


def top_many(table: DataFrame, settings=WEIGHT_SETTINGS, n: int = 10) -> DataFrame:
    """Top-``n`` for several weight settings; each is its own bounded top-k."""
    out = None
    for setting, ws, wp in settings:
        part = top(table, n=n, w_sitp=ws, w_parques=wp).select(
            F.lit(setting).cast("int").alias("setting"),
            F.lit(float(ws)).alias("w_sitp"), F.lit(float(wp)).alias("w_parques"), "*",
        )
        out = part if out is None else out.unionByName(part)
    return out


def top_blocks_many_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_many(snapshot(spark, tables_dir))


def weighted_scores_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _rankable(snapshot(spark, tables_dir))
    total = ranking.weighted_total({"sitp_score": 0.7, "parques_score": 0.3})
    return df.select("mancodigo", "sitp_score", "parques_score", total.alias("total_score"))


def agreed(c: str) -> Column:
    """The value of column ``c`` that all rows of a group have, else null."""
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c)


def access_equity(indicators: DataFrame, previous: DataFrame) -> DataFrame:
    """Access to stops and parks by stratum and neighbourhood, and for the whole city.

    A code whose rows in ``previous`` disagree on a value has none. Strata other
    than 1 to 6 count as missing; missing values form a group with a null name.
    """
    places = previous.groupBy("mancodigo").agg(agreed("estrato"), agreed("barrio"))
    stratum = F.when(F.col("estrato").isin(*"123456"), F.col("estrato"))
    groups = [("city", F.lit(None).cast("string")), ("estrato", stratum), ("barrio", F.col("barrio"))]
    group = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in groups]))
    rows = indicators.join(places, "mancodigo", "left").select(group.alias("group"), "sitp_count", "parques_count")
    return rows.groupBy("group.level", "group.name").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("sitp_count") == 0).alias("no_stop"), F.count_if(F.col("parques_count") == 0).alias("no_park"),
        F.median("sitp_count").alias("median_stops"), F.median("parques_count").alias("median_parks"),
    )
