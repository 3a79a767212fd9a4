"""Column expressions and helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.sources.state import checkpoint_root

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+"), "")).cast("long")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder, so that a lost
    executor costs no recomputation and several readers no second scan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]
