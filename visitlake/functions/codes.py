"""Codes: normalization, diagnosis types, diabetes ranges and code fallbacks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: str | Column) -> Column:
    """Trailing spaces removed and upper-cased, so 'e119 ' and 'E119' agree."""
    return F.upper(F.rtrim(col(c)))


def is_principal(diagtype: str | Column) -> Column:
    """True when the diagnosis type, trimmed of spaces, is all digits with value 1.

    ' 1' and '01' are principal; '1.0', '', 'x' and NULL are not. The result is
    never NULL, so it can drive conditional aggregates directly.
    """
    t = F.trim(col(diagtype))
    return F.coalesce(t.rlike(r"^0*1\z"), F.lit(False))


def type_sort_key(diagtype: str | Column) -> Column:
    """Sort key of a diagnosis type: numeric types in numeric order, with every
    non-numeric type (NULL, '', '1.0', 'x') before them.

    Digit strings of any length compare exactly: by (length without leading
    zeros, digits).
    """
    t = F.trim(col(diagtype))
    numeric = F.coalesce(t.rlike(r"^[0-9]+\z"), F.lit(False))
    digits = F.regexp_replace(t, "^0+", "")
    return F.when(numeric, F.struct(F.lit(1).alias("n"), F.length(digits).alias("len"), digits.alias("d"))) \
        .otherwise(F.struct(F.lit(0).alias("n"), F.lit(0).alias("len"), F.lit("").alias("d")))


def in_code_range(code: str | Column, lo: str, hi: str) -> Column:
    """True when the first three characters of a normalized code lie in [lo, hi]
    in text order ('E15' and 'E1' are outside E10-E14). NULL codes give False."""
    head = F.substring(col(code), 1, 3)
    return F.coalesce(head.between(F.lit(lo), F.lit(hi)), F.lit(False))


def is_diabetes(code: str | Column) -> Column:
    """ICD-10 E10-E14, diabetes mellitus, on a normalized code."""
    return in_code_range(code, "E10", "E14")


def is_hypertension(code: str | Column) -> Column:
    """ICD-10 I10-I15, hypertensive diseases, on a normalized code."""
    return in_code_range(code, "I10", "I15")


def is_physician_type(provider_type_code: str | Column) -> Column:
    """Provider types starting with '01' are physicians ('01', '011')."""
    return F.coalesce(col(provider_type_code).startswith("01"), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; anything else, a single space included, stays."""
    return F.nullif(col(c), F.lit(""))


def first_present(*cols: str | Column) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def is_yes(c: str | Column) -> Column:
    """A 'y'/'Y' flag, trailing spaces ignored. NULL gives False."""
    return F.coalesce(F.upper(F.rtrim(col(c))) == F.lit("Y"), F.lit(False))
