from marquee.sources import lake


def test_shuffles_get_more_partitions_for_a_larger_lake(spark, tmp_path, monkeypatch):
    spark.range(5000).coalesce(1).write.parquet(f"{tmp_path}/lake_ratings.parquet")
    paths = [f"{tmp_path}/lake_ratings.parquet", f"{tmp_path}/lake_users.parquet"]
    try:
        lake.deal_shuffles(spark, paths)
        assert spark.conf.get(lake.FIRST_PARTITIONS, None) is None
        monkeypatch.setattr(lake, "SHUFFLE_BYTES", 500)
        lake.deal_shuffles(spark, paths)
        found = int(spark.conf.get(lake.FIRST_PARTITIONS))
        monkeypatch.setattr(lake, "SHUFFLE_BYTES", 5000)
        lake.deal_shuffles(spark, paths)
        assert 8 < found == int(spark.conf.get(lake.FIRST_PARTITIONS))
    finally:
        spark.conf.unset(lake.FIRST_PARTITIONS)


def test_tasks_take_no_more_of_a_larger_lake(spark, tmp_path, monkeypatch):
    spark.range(5000).withColumnRenamed("id", "line_no").coalesce(1).write.parquet(f"{tmp_path}/lake_ratings.parquet")
    before = {limit: spark.conf.get(limit) for limit in lake.TASK_LIMITS}
    try:
        for had, kept in (("64m", str(16 << 20)), ("8m", "8m")):
            for limit in before:
                spark.conf.set(limit, had)
            lake.deal_shuffles(spark, [str(tmp_path)])
            assert [spark.conf.get(limit) for limit in before] == [kept, kept]
        monkeypatch.setattr(lake, "TASK_BYTES", 500)
        lines = spark.read.parquet(f"{tmp_path}/lake_ratings.parquet")
        assert lake.spread(lines, "line_no").rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    finally:
        for limit, value in before.items():
            spark.conf.set(limit, value)
