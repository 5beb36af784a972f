import os
import time

from pyspark.sql import functions as F

from creatorlens.session import materialize, materialize_result


def test_results_stay_and_their_intermediates_go(spark):
    made = []

    def keep(df, name):
        table = materialize(df, name)
        made.extend(os.path.dirname(f.removeprefix("file://")) for f in table.inputFiles())
        return table

    before = keep(spark.range(5), "before")

    def build():
        inner = materialize_result(spark, lambda: keep(before.where("id > 0"), "inner").where("id > 1"), "inner_result")
        return keep(inner, "step").select(F.sum("id").alias("total"))

    result = materialize_result(spark, build, "result")
    assert result.first()["total"] == 9 and before.count() == 5
    assert [os.path.exists(folder) for folder in dict.fromkeys(made)] == [True, False, False]


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString(" ").split() if "shuffle_" in name}

    before = shuffle_files()
    counts = materialize(spark.range(10_000).groupBy((F.col("id") % 7).alias("k")).count().repartition(3), "counts")
    until = time.time() + 10
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before and counts.count() == 7
