"""Joins whose rows have very frequent keys: same rows as a plain join, and no task gets all rows of a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakesmith.operators.frequent import frequent_keys, join_sliced


def test_rows_of_a_frequent_key_are_spread_and_all_found(spark):
    keys = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 101 == 0, None).otherwise(F.col("id") % 50)
    rows = spark.range(4000).select(F.col("id").alias("n"), keys.alias("k"))
    lookup = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    frequent = frequent_keys(rows, "k", slice_rows=100)
    assert frequent.values == (1,) and frequent.slices > 10
    for how in ("inner", "left", "left_semi"):
        plain = rows.join(lookup, "k", how)
        sliced = join_sliced(rows, lookup, frequent, "n", how)
        assert sliced.columns == plain.columns
        assert sorted(map(str, sliced.collect())) == sorted(map(str, plain.collect()))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = join_sliced(rows, lookup, frequent, "n")
        tasks = joined.filter("k = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 1500
