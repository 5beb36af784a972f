"""Size and engagement bands and the rule thresholds of the labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subscriber-count upper bounds of the size bands: below 10,000 is nano,
# below 100,000 micro, below 1,000,000 mid, anything larger mega.
SIZE_BANDS = (("nano", 10_000), ("micro", 100_000), ("mid", 1_000_000))
LARGEST_SIZE_BAND = "mega"

# Mean engagement-rate upper bounds: below 0.02 low, below 0.05 medium, else high.
ER_BANDS = (("low", 0.02), ("medium", 0.05))
LARGEST_ER_BAND = "high"


def size_band(subscribers: Column) -> Column:
    """Size band of a subscriber count; NULL counts as 0 (nano)."""
    s = F.coalesce(subscribers, F.lit(0))
    expr = None
    for name, upper in SIZE_BANDS:
        expr = F.when(s < upper, F.lit(name)) if expr is None else expr.when(s < upper, F.lit(name))
    return expr.otherwise(F.lit(LARGEST_SIZE_BAND))


def er_band(rate: Column) -> Column:
    """Engagement band of a mean engagement rate; NULL stays NULL."""
    expr = F.when(rate.isNull(), F.lit(None).cast("string"))
    for name, upper in ER_BANDS:
        expr = expr.when(rate < upper, F.lit(name))
    return expr.otherwise(F.lit(LARGEST_ER_BAND))
