"""Text cleaning, padding, labels and identifier masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions.codes import col

MASK = "xxx"
COMPLAINT_MAX_CHARS = 255


def zero_pad(c: str | Column, n: int) -> Column:
    """Left-pad with '0' to ``n`` characters; a longer value is cut to its first
    ``n`` characters, and '' becomes all zeros."""
    return F.lpad(col(c).cast("string"), n, "0")


def strip_separators(c: str | Column) -> Column:
    """Remove every '-' and ' ' (tabs stay)."""
    return F.translate(col(c), "- ", "")


def flatten_line_breaks(c: str | Column) -> Column:
    """Each CRLF, then each remaining LF and CR, becomes one space."""
    return F.regexp_replace(col(c), "\r\n|\r|\n", " ")


def flat_complaint(c: str | Column) -> Column:
    """The complaint on one line, trimmed of spaces at both ends (tabs stay)."""
    return F.trim(flatten_line_breaks(c))


def one_line_complaint(c: str | Column, max_chars: int = COMPLAINT_MAX_CHARS) -> Column:
    """The flattened complaint cut to ``max_chars`` characters (code points)."""
    return F.substring(flat_complaint(c), 1, max_chars)


def mask_if_equal(value: str | Column, secret: str | Column) -> Column:
    """'xxx' when the trimmed value equals the trimmed secret, else the trimmed
    value. A NULL secret masks nothing."""
    v = F.trim(col(value))
    return F.when(v == F.trim(col(secret)), F.lit(MASK)).otherwise(v)


def masked_card(card_no: str | Column, cid: str | Column) -> Column:
    """The card number without '-' and ' ', or 'xxx' when that equals the
    trimmed national id. NULL stays NULL."""
    card = strip_separators(card_no)
    return F.when(card == F.trim(col(cid)), F.lit(MASK)).otherwise(card)


def bracket_label(code: str | Column, name: str | Column) -> Column:
    """'[code]name'; NULL when either part is NULL."""
    return F.concat(F.lit("["), col(code), F.lit("]"), col(name))
