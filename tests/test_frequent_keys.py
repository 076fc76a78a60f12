"""Joins in which one key holds half of all rows."""

import pytest
from pyspark.sql import functions as F

from chartlake.operators.frequent_keys import join_by_key


@pytest.fixture()
def shuffled(spark):
    """No broadcasts and no merged partitions, as with tables too large for either."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def tables(spark):
    keys = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit("k"), F.col("id") % 3000))
    rows = spark.range(20000).select("id", keys.alias("key"))
    names = [("hot", "a"), (None, "none"), *((f"k{i}", f"n{i}") for i in range(1, 3000, 4))]
    return rows, spark.createDataFrame(names, "key string, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_equals_a_plain_join(spark, shuffled, how, nulls_match):
    rows, table = tables(spark)
    found = join_by_key(rows, table, "key", how, ["id"], nulls_match)
    other = table.withColumnRenamed("key", "other")
    same = F.col("key").eqNullSafe(F.col("other")) if nulls_match else F.col("key") == F.col("other")
    plain = rows.join(other, same, how).drop("other")
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_no_task_gets_all_rows_of_a_key(spark, shuffled):
    rows, table = tables(spark)
    largest = (join_by_key(rows, table, "key", "left", ["id"]).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
    assert largest < 1.3 * 20000 / 8


def test_empty_tables(spark):
    rows, table = tables(spark)
    assert join_by_key(rows.limit(0), table, "key", "left", ["id"]).count() == 0
    assert join_by_key(rows, table.limit(0), "key", "left", ["id"]).count() == 20000
