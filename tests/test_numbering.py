from pyspark.sql import functions as F

from playmart.operators.numbering import number_rows


def test_numbers_are_dense_and_follow_the_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 3).alias("g"))
    rows = number_rows(df, ["v"]).orderBy("v").collect()
    assert [r["position"] for r in rows] == list(range(5000))
    rows = number_rows(df, ["v"], within=["g"]).orderBy("g", "v").collect()
    for g in range(3):
        own = [r["position"] for r in rows if r["g"] == g]
        assert own == list(range(len(own)))


def test_null_groups_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "g long, v long")
    assert {(r["g"], r["v"], r["position"]) for r in number_rows(df, ["v"], ["g"]).collect()} == {
        (None, 1, 0), (None, 2, 1), (5, 3, 0)}
    assert number_rows(df.limit(0), ["v"]).count() == 0
