"""Listing change feed operators.

The feed holds one row per change of a listing; late deliveries and repeats
are normal.  The current table keeps the newest change per listing by
``updated_at`` (arrival time never decides), so merging any split or order
of the feed, or merging it twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockreach import config
from blockreach.functions.urls import public_url
from blockreach.operators.medians import group_medians
from blockreach.session import written

LISTING_COLUMNS = (
    "listing_id", "updated_at", "ingested_at", "status", "title", "description",
    "price_cop", "area_m2", "bedrooms", "lon", "lat", "cover_path",
)
IMAGE_COLUMNS = ("image_id", "position", "path", "uploaded_at")


def current_listings(changes: DataFrame) -> DataFrame:
    """One row per listing: the change with the greatest ``updated_at``.

    A grouped ``max`` over a struct led by ``updated_at``: repeats collapse
    map-side, and rows equal in (listing_id, updated_at) are equal, so the
    pick is deterministic.  ``versions`` counts distinct ``updated_at``.
    """
    rest = [c for c in LISTING_COLUMNS if c not in ("listing_id", "updated_at")]
    out = changes.groupBy("listing_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("_cur"),
        F.count_distinct("updated_at").alias("versions"),
    )
    return out.select(
        "listing_id", "_cur.updated_at", *[F.col(f"_cur.{c}").alias(c) for c in rest],
        F.col("versions").cast("bigint"),
    )


_BUCKET_MICROS = 3_600_000_000  # one hour of arrival time


def history(changes: DataFrame) -> DataFrame:
    """Every version of every listing with the period in which it was valid and its price change.

    Versions follow ``updated_at``, whenever they arrived; the last one has no end.
    The price change is against the latest earlier price, null without one.
    """
    versions = Window.partitionBy("listing_id").orderBy("updated_at")
    earlier = F.last("price_cop", ignorenulls=True).over(versions.rowsBetween(Window.unboundedPreceding, -1))
    rows = changes.select("listing_id", "updated_at", "status", "title", "price_cop").dropDuplicates(["listing_id", "updated_at"])
    return rows.select(
        "listing_id", F.row_number().over(versions).cast("bigint").alias("version"),
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(versions).alias("valid_to"),
        "status", "title", "price_cop", (F.col("price_cop") - earlier).alias("price_change"),
    )


def plain_status(status: str = "status") -> Column:
    return F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))


def _month(moment: str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")), "month")


def market_by_month(versions: DataFrame) -> DataFrame:
    """Listings on offer at each month's end with their median price, and what was published, sold or reduced in the month.

    ``versions`` comes from :func:`history`. Months in which no version begins are left out.
    """
    before = F.lag("state").over(Window.partitionBy("listing_id").orderBy("version"))
    rows = versions.withColumn("state", F.coalesce(plain_status(), F.lit(""))).withColumns({"was": F.coalesce(before, F.lit("")), "month": _month("valid_from")})
    rows = written(rows.select("month", "valid_to", "state", "was", "price_cop", "price_change"), "listing-versions")
    became = lambda state: F.count_if((F.col("state") == state) & (F.col("was") != state))
    months = written(rows.groupBy("month").agg(became("active").alias("published"), became("sold").alias("sold"), F.count_if(F.col("price_change") < 0).alias("price_cuts")), "listing-months")
    # A version is in force at the ends of all months from its own to the one before the next version's.
    last = F.coalesce(F.add_months(_month("valid_to"), -1), F.lit(months.agg(F.max("month")).first()[0]).cast("date"))
    offered = rows.where((F.col("state") == "active") & (last >= F.col("month"))).select(F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("month"), "price_cop")
    offered = offered.join(F.broadcast(months.select("month")), "month", "left_semi")
    active = offered.groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    medians = group_medians(offered, ["month"], "price_cop").select("month", F.col("median").alias("median_price"))
    return months.join(active, "month", "left").join(medians, "month", "left").select(
        "month", F.coalesce("active", F.lit(0)).cast("long").alias("active"), "median_price", "published", "sold", "price_cuts")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same listing had arrived.

    For a change r, ``newest_before`` is the greatest ``updated_at`` among
    strictly earlier arrivals of the same listing; r is late when that is
    newer than its own.  It is a running max over arrival time, computed in
    two levels so no listing's history lands in one task: per (listing,
    arrival hour) maxima with a prefix over hours, plus a running max inside
    the hour.
    """
    arrived = F.unix_micros("ingested_at")
    rows = changes.select("listing_id", "updated_at", "ingested_at").distinct().withColumn(
        "_hour", F.floor(arrived / F.lit(_BUCKET_MICROS))
    )
    hours = rows.groupBy("listing_id", "_hour").agg(F.max("updated_at").alias("_hour_max"))
    earlier_hours = Window.partitionBy("listing_id").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = hours.select("listing_id", "_hour", F.max("_hour_max").over(earlier_hours).alias("_before_hour"))
    earlier_in_hour = Window.partitionBy("listing_id", "_hour").orderBy(arrived).rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = rows.withColumn("_in_hour", F.max("updated_at").over(earlier_in_hour)).join(
        prefix, ["listing_id", "_hour"]
    )
    newest = F.greatest(F.col("_before_hour"), F.col("_in_hour"))
    late = with_prev.withColumn("newest_before", newest).where(F.col("newest_before") > F.col("updated_at"))
    grouped = late.groupBy("listing_id", "updated_at").agg(
        F.min("ingested_at").alias("ingested_at"), F.max("newest_before").alias("newest_before")
    )
    delay = F.floor(
        (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return grouped.select(
        "listing_id", "updated_at", "ingested_at", "newest_before", delay.alias("delay_seconds")
    )


def with_cover_url(df: DataFrame, base: str = config.STORAGE_BASE,
                   bucket: str = config.IMAGE_BUCKET) -> DataFrame:
    return df.withColumn("cover_url", public_url(F.col("cover_path"), base, bucket))


def images_by_listing(images: DataFrame, base: str = config.STORAGE_BASE,
                      bucket: str = config.IMAGE_BUCKET) -> DataFrame:
    """listing_id and its images in display order, each with a public URL.

    Order: position ascending with nulls last, then path ascending with nulls
    last, then image_id.  Sorting happens inside each listing's array.
    """
    key = F.struct(
        F.col("position").isNull().alias("_pn"), F.col("position").alias("_p"),
        F.col("path").isNull().alias("_an"), F.col("path").alias("_a"),
        F.col("image_id").alias("_i"),
        F.struct(*IMAGE_COLUMNS, public_url(F.col("path"), base, bucket).alias("url")).alias("_img"),
    )
    grouped = images.groupBy("listing_id").agg(F.sort_array(F.collect_list(key)).alias("_imgs"))
    return grouped.select("listing_id", F.transform("_imgs", lambda e: e["_img"]).alias("images"))


def listing_details(current: DataFrame, images: DataFrame, base: str = config.STORAGE_BASE,
                    bucket: str = config.IMAGE_BUCKET) -> DataFrame:
    """listing_id, the listing object with cover_url, and its nested images."""
    listing_cols = [c for c in LISTING_COLUMNS if c != "ingested_at"]
    listing = F.struct(*listing_cols, public_url(F.col("cover_path"), base, bucket).alias("cover_url"))
    per_listing = images_by_listing(images, base, bucket)
    out = current.select("listing_id", listing.alias("listing")).join(per_listing, "listing_id", "left")
    empty = F.array().cast(per_listing.schema["images"].dataType)
    return out.select("listing_id", "listing", F.coalesce(F.col("images"), empty).alias("images"))


def usable_location(lon_col="lon", lat_col="lat") -> F.Column:
    """A location near the projection's zone: both present, longitude within 10 degrees."""
    return (
        F.col(lon_col).isNotNull() & F.col(lat_col).isNotNull()
        & (F.abs(F.col(lon_col) - F.lit(-74.077507916667)) <= F.lit(10.0))
    )
