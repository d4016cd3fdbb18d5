"""Numeric cell clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(col: Column | str) -> Column:
    """The value as a double with NaN turned into null.

    NaN poisons `avg` and `sum`, and the panel treats it as a missing value.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    return F.when(~F.isnan(c), c)
