"""Series keys: postal codes stored as text that may have lost leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_key(col: Column | str, width: int = 5) -> Column:
    """Left-pads with zeros to at least `width` characters, never truncating.

    Plain `lpad(c, 5, '0')` cuts longer keys down to five characters, so the
    pad length is the larger of `width` and the key's own length.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), F.lit("0"))


def is_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^[0-9]+$")


def series_key(col: Column | str, width: int = 5) -> Column:
    """The series id of a stored key: spaces trimmed, then zero-padded."""
    c = F.col(col) if isinstance(col, str) else col
    return pad_key(F.trim(c), width)


def valid_series_key(col: Column | str, width: int = 5) -> Column:
    """`series_key`, or null when the trimmed key is not all ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(is_digits(trimmed), pad_key(trimmed, width))
