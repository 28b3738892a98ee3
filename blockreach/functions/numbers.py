"""Reading numbers out of the indicator table's text columns.

The indicator table travels as CSV, so every count and score arrives as text
and some of it is junk.  Two readings are used:

* :func:`parse_number` - strict: optional sign, ASCII digits, optional
  fraction and exponent, after trimming ASCII spaces and tabs; anything else
  is null.  Used when the table is scanned with types.
* :func:`number_or_zero` - the scoring reading: the same number, with null
  and junk becoming 0.

A plain ``cast`` is not used on raw text: under ANSI mode it raises on junk,
and ``try_cast`` accepts Java forms such as ``1d`` or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"

def parse_number(text: Column) -> Column:
    """Double value of numeric text, or null."""
    trimmed = F.regexp_replace(text, _EDGE_BLANKS, "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def _shifted(number: Column) -> Column:
    """The whole number that numeric text with a fraction or exponent stands for, as text, or null."""
    part = lambda k: F.regexp_extract(number, r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z", k)
    digits = F.concat(part(2), part(3))
    shown = F.ltrim(digits, F.lit("0"))
    shift = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).cast("long")
    # How many of the digits from the first non-zero one stand before the decimal point.
    before = F.length(part(2)) + shift - (F.length(digits) - F.length(shown))
    whole = before.between(1, 19) & (F.rtrim(F.substr(shown, before.cast("int") + 1), F.lit("0")) == "")
    return F.when(shown == "", F.lit("0")).when(whole, F.concat(part(1), F.rpad(shown, F.least(before, F.lit(19)).cast("int"), F.lit("0"))))


def parse_whole(text: Column, dtype: str) -> Column:
    """Numeric text as an integer type when it is a whole number in range, else null.

    Digits are shifted by the exponent as text, so none is rounded away. That
    seldom-used part runs in a lambda, which keeps it out of generated code.
    """
    number = F.regexp_replace(text, _EDGE_BLANKS, "")
    other = F.when(number.rlike(NUMBER_PATTERN), F.get(F.transform(F.array(number), _shifted), F.lit(0)))
    return F.when(number.rlike(r"^[+-]?[0-9]+\z"), number).otherwise(other).try_cast(dtype)


def parse_count(text: Column) -> Column:
    return parse_whole(text, "bigint")


def parse_score(text: Column) -> Column:
    return parse_whole(text, "int")


def number_or_zero(col: Column) -> Column:
    """Numeric reading for scoring: text or numbers, missing or junk as 0.0."""
    return F.coalesce(parse_number(col.cast("string")), F.lit(0.0))
