"""Range-partitioned numbering equals row_number, also for one very large group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import number_within


def test_number_within_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(1, f"n{rnd.randint(0, 50)}", i) for i in range(1200)]  # one hot group
    rows += [(g, f"n{rnd.randint(0, 5)}", 2000 + g * 10 + j) for g in range(2, 30) for j in range(rnd.randint(0, 4))]
    df = spark.createDataFrame(rows, "user_id long, name string, id long")
    order = [F.col("name").asc(), F.col("id").desc()]
    got = {r.id: r.position for r in number_within(df, ["user_id"], order, parts=7).collect()}
    want = {r.id: r.p for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("user_id").orderBy(*order))).collect()}
    assert got == want
