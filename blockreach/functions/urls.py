"""Public URLs of objects in the listing image store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach import config


def public_url_prefix(base: str = config.STORAGE_BASE, bucket: str = config.IMAGE_BUCKET) -> str:
    return f"{base.rstrip('/')}/storage/v1/object/public/{bucket}/"


def public_url(path: Column, base: str = config.STORAGE_BASE,
               bucket: str = config.IMAGE_BUCKET) -> Column:
    """Null for a null or empty path, else the public URL with the path as stored.

    Nothing is trimmed, case-folded or URL-encoded: the store keys objects by
    the exact path text.
    """
    prefix = public_url_prefix(base, bucket)
    return F.when(path.isNotNull() & (F.length(path) > 0), F.concat(F.lit(prefix), path))
