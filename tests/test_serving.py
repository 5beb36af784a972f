import os

import pytest

from creatorlens.operators import recommend


def test_abbreviated_counts(spark):
    from pyspark.sql import functions as F
    values = [0, 999, 1000, 1249, 1250, 999_999, 1_000_000, 1_250_000, 1_249_999, 81_900_000]
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    got = [r[0] for r in df.select(recommend.abbreviated_count(F.col("s"))).collect()]
    assert got == ["0", "999", "1.0K", "1.2K", "1.3K", "1000.0K", "1.0M", "1.3M", "1.2M", "81.9M"]
