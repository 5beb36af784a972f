from pyspark.sql import functions as F

from creatorlens.operators.id_index import IdIndex


def test_only_possible_hits_are_looked_up(spark, tmp_path):
    stored = spark.range(20_000).select(F.concat(F.lit("v"), "id").alias("video_id")).union(spark.sql("select cast(null as string)"))
    reads = []

    def table():
        reads.append(1)
        return stored

    index = IdIndex(table, ["video_id"], str(tmp_path / "ids"))
    asked = spark.range(15_000, 45_000).select(F.concat(F.lit("v"), "id").alias("video_id"))
    possible = index.possible(asked)
    assert possible.join(stored, "video_id", "left_semi").count() == 5_000 and possible.count() < 5_250
    assert index.stored(asked.union(asked)).count() == 5_000
    new = spark.createDataFrame([("new1",), ("new2",)], "video_id string")
    before = index.stored(new).count()
    index.add(new)
    assert before == 0 and index.possible(new).count() == 2 and index.stored(new).count() == 0
    stored = stored.union(new)
    assert index.stored(new).count() == 2


def test_empty_table_and_empty_batch(spark, tmp_path):
    empty = spark.createDataFrame([], "video_id string")
    index = IdIndex(lambda: empty, ["video_id"], str(tmp_path / "ids"))
    assert index.stored(empty).count() == 0
    assert index.stored(spark.createDataFrame([("a",), (None,)], empty.schema)).count() == 0
