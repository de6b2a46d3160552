"""Global positions and group ranks against plain equivalents."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from giftlens.operators.scale import with_global_position, with_group_rank


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k")]
    got = with_global_position(df, order, "p")
    want = df.withColumn("p", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("v", "k", "p").collect()) == sorted(want.collect())
    assert got.select(F.max("p_of")).first()[0] == 1000


def test_group_rank_matches_row_number(spark):
    # One group holds most rows and spans several ranges; NULL keys form groups of their own.
    rows = [("hot", None, i) for i in range(400)]
    rows += [(f"g{i % 9}", i % 2, i) for i in range(90)]
    rows += [(None, None, i) for i in range(30)] + [(None, 1, 5), ("hot", 1, 7)]
    df = spark.createDataFrame(rows, "a string, b int, v int")
    got = with_group_rank(df, ["a", "b"], [F.col("v").desc()], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("a", "b").orderBy(F.col("v").desc())))
    assert got.columns == want.columns
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
