"""blockreach: proximity analytics for city blocks on Spark.

For every city block the library answers how many bus stops and parks lie
within walking distance, turns those counts into 1-5 scores, keeps an
indicator table up to date and serves filtered, paged and weighted rankings
over it, plus feed and detail queries over a property-listing change feed.

Everything is expressed as lazy DataFrame transformations:

* ``functions``  column expressions: Esri JSON decoding, map projection,
  geometry boxes and segments, numeric text parsing, public URLs.
* ``operators``  table operators: the grid-partitioned spatial joins, catchment
  buffers, average-rank scoring, ranking and paging, listing merges.
* ``sources``    landed feature pages, saved layers, the indicator CSV and
  GeoPackage files.
* ``plans``      end-to-end jobs that read the landed tables and compose the
  operators.
* ``streaming``  Structured Streaming versions of landing and upserts.
"""

__version__ = "0.1.0"
