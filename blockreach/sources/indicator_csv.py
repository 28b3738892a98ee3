"""The indicator table as CSV text, and its typed reading.

The indicator table is exchanged as a UTF-8 CSV with a header.  Its key must
stay text (leading zeros matter), notes hold commas, quotes and line breaks,
and counts may be junk.  So the table is always read with every column as a
string, matched by header name, and typed afterwards with the strict numeric
rule of ``functions.numbers``.

Writing always targets a new folder: Spark cannot overwrite a path it is
reading from, and a snapshot is never replaced in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blockreach import config
from blockreach.functions.numbers import parse_count, parse_score
from blockreach.session import path_exists

# RFC 4180 quoting: quotes are doubled, fields with separators, quotes or
# line breaks are quoted.  Empty strings are written quoted so they stay
# distinct from nulls, which are written as nothing.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field is null and a quoted one the empty
# string; the null marker is set to a character no text field holds, so the
# empty string is not folded into null.
_READ_OPTIONS = {"inferSchema": "false", "emptyValue": "", "nullValue": "\u0000"}

_TYPES = {
    "sitp_count": parse_count,
    "sitp_score": parse_score,
    "parques_count": parse_count,
    "parques_score": parse_score,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` (geometry dropped) as CSV with a header to a new folder."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"refusing to write over {path}")
    out = df.drop("geometry") if "geometry" in df.columns else df
    out = out.select([F.col(c).cast("string").alias(c) for c in out.columns])
    out.write.options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header; a missing table is an error."""
    try:
        df = spark.read.options(**{**CSV_OPTIONS, **_READ_OPTIONS}).csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no indicator table at {path}") from exc
    return df


def typed(df: DataFrame) -> DataFrame:
    """Key and carried columns as text; counts and scores typed, junk as null.

    Columns are found by name.  Absent numeric columns are left absent.
    """
    cols = []
    for c in df.columns:
        if c in _TYPES:
            cols.append(_TYPES[c](F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def indicator_text(df: DataFrame) -> DataFrame:
    """The table's known columns in file order, as stored."""
    return df.select(*[c for c in config.INDICATOR_COLUMNS if c in df.columns])
