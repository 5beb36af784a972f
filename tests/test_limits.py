"""No hidden limits: long recommendation lists, error bodies and changed inputs."""

from creatorlens.operators import recommend
from creatorlens.session import input_version


def test_a_campaign_gets_as_many_creators_as_it_asks_for(spark):
    pairs = spark.range(100).selectExpr(
        "'k' campaign_id", "80 top_n", "cast(id as string) channel_id", "'t' title", "id / 100.0D match_score",
        "'Low' predicted_roi_band", "id subscriber_count", "0.1D avg_engagement_rate")
    campaigns = spark.createDataFrame([("k", 80)], "campaign_id string, top_n int")
    assert recommend.recommendations(pairs, campaigns).count() == 80


def test_a_new_file_in_a_partition_changes_the_version(spark, tmp_path):
    table = f"file:{tmp_path}/t"
    spark.range(3).selectExpr("id", "1 part").write.partitionBy("part").parquet(table)
    before = input_version(spark, [table])
    assert before == input_version(spark, [table])
    spark.range(3).write.mode("append").parquet(f"{table}/part=1")
    assert before != input_version(spark, [table])
