import math
import os

import duckdb
import pandas as pd
import pytest

from blockreach.plans import indicator_jobs, landing_jobs, listing_jobs
from blockreach.plans.reference_sql import BY_QUERY
from conftest import data_dir

JOBS = {
    "scan_indicator_csv": indicator_jobs.scan_indicator_csv,
    "number_or_zero": indicator_jobs.number_or_zero_values,
    "quintile_score": indicator_jobs.quintile_score,
    "average_percent_rank": indicator_jobs.average_percent_rank,
    "distinct_value_guard": indicator_jobs.distinct_value_guard,
    "snapshot_score_histogram": indicator_jobs.snapshot_score_histogram,
    "validate_snapshot_keys": indicator_jobs.validate_snapshot_keys,
    "filtered_total": indicator_jobs.filtered_total,
    "browse_blocks": indicator_jobs.browse_blocks,
    "top_blocks": indicator_jobs.top_blocks,
    "top_blocks_many_weights": indicator_jobs.top_blocks_many_weights,
    "weighted_scores_all": indicator_jobs.weighted_scores_all,
    "fetch_run_audit": landing_jobs.fetch_run_audit,
    "pages_to_refetch": landing_jobs.pages_to_refetch,
    "scan_feature_service": landing_jobs.scan_feature_service,
    "upsert_listings": listing_jobs.upsert_listings,
    "listing_feed": listing_jobs.listing_feed,
    "image_public_urls": listing_jobs.image_public_urls,
    "orphan_listing_images": listing_jobs.orphan_listing_images,
    "late_listing_changes": listing_jobs.late_listing_changes,
}

TABLES = ("fetch_runs", "block_features", "amenity_features", "indicator_snapshot", "listings", "listing_images")


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def _rows(pdf: pd.DataFrame):
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    return d, con


def test_every_query_has_a_job():
    assert set(JOBS) == set(BY_QUERY)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, tables, name):
    d, con = tables
    got = JOBS[name](spark, d)
    expected = con.execute(BY_QUERY[name]).df()
    assert list(expected.columns) == got.columns
    assert _rows(got.toPandas()) == _rows(expected)
