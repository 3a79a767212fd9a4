"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions.codes import col

MONEY_OUT = "decimal(38,2)"
AMOUNT = "decimal(38,3)"


def truncate_money(c: str | Column, places: int = 2) -> Column:
    """Cut toward zero to ``places`` decimals: 1.239 gives 1.23, -1.239 -1.23."""
    x = col(c)
    return F.when(x < 0, F.ceil(x, places)).otherwise(F.floor(x, places)).cast(f"decimal(38,{places})")


def line_amount(qty: str | Column, unit: str | Column) -> Column:
    """Quantity times a decimal unit amount, exact."""
    return (col(qty) * col(unit)).cast(AMOUNT)


def money_text(c: str | Column) -> Column:
    """A decimal as plain text with its scale kept ('5.00', '-1.23')."""
    return col(c).cast("string")
