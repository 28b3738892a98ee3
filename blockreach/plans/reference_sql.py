"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a DuckDB statement over the landed tables registered as
views under their own names (``fetch_runs``, ``block_features``,
``amenity_features``, ``indicator_snapshot``, ``listings``,
``listing_images``).  They are written independently of the Spark plans -
plain windows, self-joins and sorts - and the tests compare each job with
its statement.  They are tests, not the implementation: the Spark jobs avoid
exactly the global sorts and self-joins these use.
"""

# Numeric text rule: trim ASCII spaces and tabs, then optional sign, digits,
# optional fraction and exponent; anything else is null.
_NUM = (
    "(CASE WHEN regexp_full_match(trim({c}, ' ' || chr(9)), "
    "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({c}, ' ' || chr(9)) AS DOUBLE) END)"
)


def _num(c: str) -> str:
    return _NUM.format(c=c)


def _whole(c: str, sql_type: str, bound: str) -> str:
    v = _num(c)
    return (f"(CASE WHEN {v} = floor({v}) AND {v} >= -{bound} AND {v} < {bound} "
            f"THEN CAST({v} AS {sql_type}) END)")


def _count(c: str) -> str:
    return _whole(c, "BIGINT", "9223372036854775808.0")


def _score(c: str) -> str:
    return _whole(c, "INTEGER", "2147483648.0")


def _zero(c: str) -> str:
    return f"coalesce({_num(c)}, 0.0)"


TYPED_SNAPSHOT = f"""
SELECT mancodigo, barrio, estrato, note,
       {_count('sitp_count')} AS sitp_count, {_score('sitp_score')} AS sitp_score,
       {_count('parques_count')} AS parques_count, {_score('parques_score')} AS parques_score
FROM indicator_snapshot
"""

NUMBER_OR_ZERO = f"""
SELECT mancodigo, {_zero('sitp_count')} AS sitp_count, {_zero('sitp_score')} AS sitp_score,
       {_zero('parques_count')} AS parques_count, {_zero('parques_score')} AS parques_score
FROM indicator_snapshot
"""

_RANKED = f"""
WITH v AS (
  SELECT mancodigo, {_zero('sitp_count')} AS sv, {_zero('parques_count')} AS pv FROM indicator_snapshot
), r AS (
  SELECT mancodigo, sv, pv,
         count(*) OVER () AS n,
         count(*) OVER (PARTITION BY sv) AS sk,
         count(*) OVER (ORDER BY sv RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS scum,
         count(*) OVER (PARTITION BY pv) AS pk,
         count(*) OVER (ORDER BY pv RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pcum,
         (SELECT count(DISTINCT sv) FROM v) AS sd,
         (SELECT count(DISTINCT pv) FROM v) AS pd
  FROM v
)
"""

QUINTILE_SCORE = _RANKED + """
SELECT mancodigo,
       sv AS sitp_value,
       CAST(CASE WHEN sd <= 1 THEN 1 ELSE (5 * (2 * scum - sk + 1) + 2 * n - 1) // (2 * n) END AS INTEGER) AS sitp_score,
       pv AS parques_value,
       CAST(CASE WHEN pd <= 1 THEN 1 ELSE (5 * (2 * pcum - pk + 1) + 2 * n - 1) // (2 * n) END AS INTEGER) AS parques_score
FROM r
"""

AVERAGE_PERCENT_RANK = _RANKED + """
SELECT mancodigo,
       sv AS sitp_value, (2 * scum - sk + 1) / (2.0 * n) AS sitp_pct,
       pv AS parques_value, (2 * pcum - pk + 1) / (2.0 * n) AS parques_pct
FROM r
"""

DISTINCT_VALUE_GUARD = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {_zero(c)}) AS distinct_values, "
    f"count(DISTINCT {_zero(c)}) <= 1 AS constant FROM indicator_snapshot"
    for c in ("sitp_count", "sitp_score", "parques_count", "parques_score")
)

SNAPSHOT_SCORE_HISTOGRAM = f"""
SELECT 'sitp' AS layer, {_score('sitp_score')} AS score, count(*) AS rows FROM indicator_snapshot GROUP BY 2
UNION ALL
SELECT 'parques' AS layer, {_score('parques_score')} AS score, count(*) AS rows FROM indicator_snapshot GROUP BY 2
"""

VALIDATE_SNAPSHOT_KEYS = """
SELECT mancodigo, count(*) AS copies, count(DISTINCT row(barrio, estrato, note)) AS variants,
       count(DISTINCT row(barrio, estrato, note)) > 1 AS conflict
FROM indicator_snapshot GROUP BY mancodigo HAVING count(*) >= 2
"""

FILTERED_TOTAL = f"""
SELECT count(*) AS total FROM indicator_snapshot
WHERE {_count('sitp_count')} >= 50 AND {_count('parques_count')} >= 3
"""

BROWSE_BLOCKS = f"""
WITH passing AS (
  SELECT * FROM indicator_snapshot
  WHERE {_count('sitp_count')} >= 50 AND {_count('parques_count')} >= 3
), numbered AS (
  SELECT row_number() OVER (ORDER BY mancodigo, barrio NULLS LAST, estrato NULLS LAST, note NULLS LAST,
         sitp_count NULLS LAST, sitp_score NULLS LAST, parques_count NULLS LAST, parques_score NULLS LAST) AS position,
         *, count(*) OVER () AS total
  FROM passing
)
SELECT position, mancodigo, barrio, estrato, note, sitp_count, sitp_score, parques_count, parques_score, total
FROM numbered WHERE position > 400 AND position <= 600
"""

_TYPED_CTE = f"WITH t AS ({TYPED_SNAPSHOT})"

TOP_BLOCKS = _TYPED_CTE + """
, s AS (
  SELECT mancodigo, sitp_count, sitp_score, parques_count, parques_score,
         CAST(sitp_score AS DOUBLE) * 1.0 + CAST(parques_score AS DOUBLE) * 1.0 AS total_score
  FROM t
)
SELECT row_number() OVER (ORDER BY total_score DESC NULLS LAST, mancodigo, sitp_count NULLS LAST,
       sitp_score NULLS LAST, parques_count NULLS LAST, parques_score NULLS LAST) AS rank, *
FROM s
ORDER BY rank LIMIT 10
"""

TOP_BLOCKS_MANY_WEIGHTS = _TYPED_CTE + """
, w(setting, w_sitp, w_parques) AS (
  VALUES (1, 1.0, 1.0), (2, 2.0, 1.0), (3, 1.0, 2.0), (4, 1.0, 0.0), (5, 0.0, 1.0), (6, 1.0, -1.0)
), s AS (
  SELECT w.setting, CAST(w.w_sitp AS DOUBLE) AS w_sitp, CAST(w.w_parques AS DOUBLE) AS w_parques,
         t.mancodigo, t.sitp_count, t.sitp_score, t.parques_count, t.parques_score,
         CAST(t.sitp_score AS DOUBLE) * CAST(w.w_sitp AS DOUBLE)
           + CAST(t.parques_score AS DOUBLE) * CAST(w.w_parques AS DOUBLE) AS total_score
  FROM t, w
), r AS (
  SELECT row_number() OVER (PARTITION BY setting ORDER BY total_score DESC NULLS LAST, mancodigo,
         sitp_count NULLS LAST, sitp_score NULLS LAST, parques_count NULLS LAST, parques_score NULLS LAST) AS rank, *
  FROM s
)
SELECT setting, w_sitp, w_parques, rank, mancodigo, sitp_count, sitp_score, parques_count, parques_score, total_score
FROM r WHERE rank <= 10
"""

WEIGHTED_SCORES_ALL = _TYPED_CTE + """
SELECT mancodigo, sitp_score, parques_score,
       CAST(sitp_score AS DOUBLE) * 0.7 + CAST(parques_score AS DOUBLE) * 0.3 AS total_score
FROM t
"""

FETCH_RUN_AUDIT = """
WITH rows AS (
  SELECT run_id, objectid FROM block_features
  UNION ALL SELECT run_id, objectid FROM amenity_features
), per AS (
  SELECT run_id, count(*) AS landed_rows, count(DISTINCT objectid) AS distinct_ids FROM rows GROUP BY run_id
)
SELECT r.run_id, r.layer, r.reported_count,
       coalesce(p.landed_rows, 0) AS landed_rows, coalesce(p.distinct_ids, 0) AS distinct_ids,
       coalesce(p.landed_rows, 0) - coalesce(p.distinct_ids, 0) AS repeated_rows,
       r.reported_count - coalesce(p.distinct_ids, 0) AS missing,
       CASE WHEN r.error_body IS NOT NULL THEN 'error'
            WHEN r.reported_count IS NULL THEN 'no_count'
            WHEN r.reported_count - coalesce(p.distinct_ids, 0) > 0 THEN 'short'
            WHEN r.reported_count - coalesce(p.distinct_ids, 0) < 0 THEN 'over'
            ELSE 'ok' END AS status,
       r.error_body
FROM fetch_runs r LEFT JOIN per p ON p.run_id = r.run_id
"""

PAGES_TO_REFETCH = """
WITH good AS (
  SELECT run_id, layer, batch_size, reported_count,
         unnest(range(0, reported_count, batch_size)) AS page_offset
  FROM fetch_runs WHERE error_body IS NULL AND reported_count IS NOT NULL
), rows AS (
  SELECT run_id, page_offset, objectid FROM block_features
  UNION ALL SELECT run_id, page_offset, objectid FROM amenity_features
), landed AS (
  SELECT run_id, page_offset, count(DISTINCT objectid) AS landed FROM rows GROUP BY 1, 2
)
SELECT g.run_id, g.layer, g.page_offset,
       least(g.batch_size, g.reported_count - g.page_offset) AS expected,
       coalesce(l.landed, 0) AS landed
FROM good g LEFT JOIN landed l ON l.run_id = g.run_id AND l.page_offset = g.page_offset
WHERE coalesce(l.landed, 0) < least(g.batch_size, g.reported_count - g.page_offset)
UNION ALL
SELECT run_id, layer, NULL, NULL, NULL FROM fetch_runs
WHERE error_body IS NOT NULL OR reported_count IS NULL
"""

SCAN_FEATURE_SERVICE = """
WITH rows AS (
  SELECT 'manzanas' AS layer, objectid, run_id, page_offset, fetched_at, mancodigo,
         CAST(NULL AS VARCHAR) AS attributes, geometry FROM block_features
  UNION ALL
  SELECT layer, objectid, run_id, page_offset, fetched_at, CAST(NULL AS VARCHAR), attributes, geometry
  FROM amenity_features
), kept AS (
  SELECT * FROM rows
  WHERE run_id NOT IN (SELECT run_id FROM fetch_runs WHERE error_body IS NOT NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY layer, objectid
                               ORDER BY fetched_at DESC, page_offset DESC, run_id DESC) AS rn
  FROM kept
)
SELECT layer, objectid, run_id, page_offset, fetched_at, mancodigo, attributes, geometry
FROM ranked WHERE rn = 1
"""

_CURRENT = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY listing_id) AS versions
  FROM listings
), cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""

UPSERT_LISTINGS = _CURRENT + """
SELECT listing_id, updated_at, ingested_at, status, title, description, price_cop, area_m2,
       bedrooms, lon, lat, cover_path, versions
FROM cur
"""

_URL = ("CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
        "ELSE 'https://media.example.test/storage/v1/object/public/listing-images/' || {c} END")

LISTING_FEED = _CURRENT + f"""
SELECT listing_id, updated_at, status, title, description, price_cop, area_m2, bedrooms, lon, lat,
       cover_path, {_URL.format(c='cover_path')} AS cover_url
FROM cur ORDER BY listing_id LIMIT 20
"""

IMAGE_PUBLIC_URLS = f"""
SELECT image_id, listing_id, position, path, {_URL.format(c='path')} AS url FROM listing_images
"""

ORPHAN_LISTING_IMAGES = """
SELECT image_id, listing_id, position, path, uploaded_at FROM listing_images
WHERE listing_id NOT IN (SELECT listing_id FROM listings)
"""

LATE_LISTING_CHANGES = """
SELECT r.listing_id, r.updated_at, min(r.ingested_at) AS ingested_at, max(s.updated_at) AS newest_before,
       CAST(floor((epoch_us(min(r.ingested_at)) - epoch_us(r.updated_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM listings r JOIN listings s
  ON s.listing_id = r.listing_id AND s.updated_at > r.updated_at AND s.ingested_at < r.ingested_at
GROUP BY r.listing_id, r.updated_at
"""

BY_QUERY = {
    "scan_indicator_csv": TYPED_SNAPSHOT,
    "number_or_zero": NUMBER_OR_ZERO,
    "quintile_score": QUINTILE_SCORE,
    "average_percent_rank": AVERAGE_PERCENT_RANK,
    "distinct_value_guard": DISTINCT_VALUE_GUARD,
    "snapshot_score_histogram": SNAPSHOT_SCORE_HISTOGRAM,
    "validate_snapshot_keys": VALIDATE_SNAPSHOT_KEYS,
    "filtered_total": FILTERED_TOTAL,
    "browse_blocks": BROWSE_BLOCKS,
    "top_blocks": TOP_BLOCKS,
    "top_blocks_many_weights": TOP_BLOCKS_MANY_WEIGHTS,
    "weighted_scores_all": WEIGHTED_SCORES_ALL,
    "fetch_run_audit": FETCH_RUN_AUDIT,
    "pages_to_refetch": PAGES_TO_REFETCH,
    "scan_feature_service": SCAN_FEATURE_SERVICE,
    "upsert_listings": UPSERT_LISTINGS,
    "listing_feed": LISTING_FEED,
    "image_public_urls": IMAGE_PUBLIC_URLS,
    "orphan_listing_images": ORPHAN_LISTING_IMAGES,
    "late_listing_changes": LATE_LISTING_CHANGES,
}
