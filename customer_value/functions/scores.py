"""Score columns: recency, frequency and monetary bands 1..3 (3 is best).

Values are compared with cut points; a value equal to a cut point falls in
the upper band.  This is not ``ntile``: ties never split across bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _band(value: Column, low: Column, high: Column, top: int, mid: int, rest: int) -> Column:
    return (
        F.when(value >= high, F.lit(top))
        .when(value >= low, F.lit(mid))
        .otherwise(F.lit(rest))
        .cast("long")
    )


def recency_score(recency: Column, low: Column, high: Column) -> Column:
    """1 at or above the upper cut point, 2 at or above the lower, else 3."""
    return _band(recency, low, high, 1, 2, 3)


def frequency_score(frequency: Column, low: int = 2, high: int = 5) -> Column:
    """3 for ``high`` or more orders, 2 for ``low`` or more, else 1 (NULL too)."""
    return _band(frequency, F.lit(low), F.lit(high), 3, 2, 1)


def monetary_score(monetary: Column, low: Column, high: Column) -> Column:
    """3 at or above the upper cut point, 2 at or above the lower, else 1 (NULL too)."""
    return _band(monetary, low, high, 3, 2, 1)
