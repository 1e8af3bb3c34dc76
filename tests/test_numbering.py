from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetrail.operators.numbering import number_rows


def test_numbers_follow_the_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id").cast("string").alias("s"))
    got = number_rows(df, [F.col("k"), F.col("s")])
    want = df.select("*", F.row_number().over(Window.orderBy("k", "s")).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == 5000
