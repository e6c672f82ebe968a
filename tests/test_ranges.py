import random

from pyspark.sql import functions as F

from fxloom.sources.jdbc import range_index, range_partitioned, range_predicates


def test_range_predicates_cover_every_row_once(spark):
    rng = random.Random(5)
    values = [None, -10 ** 15, -1, 0, 1, 99, 100, 101, 10 ** 12, 1704067200000] + \
        [rng.randint(-500, 1500) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "timestamp bigint")
    for lower, upper, n in [(0, 100, 4), (0, 1000, 7), (50, 51, 3), (100, 0, 5), (0, 10, 1), (-300, 1200, 16)]:
        preds = range_predicates("timestamp", lower, upper, n)
        matches = df.select(*[F.expr(p).cast("int").alias(f"p{i}") for i, p in enumerate(preds)]).collect()
        assert all(sum(v or 0 for v in row) == 1 for row in matches), (lower, upper, n)
        idx = df.select(range_index("timestamp", lower, upper, n).alias("i"),
                        *[F.expr(p).alias(f"p{i}") for i, p in enumerate(preds)]).collect()
        assert all(row[f"p{row.i}"] for row in idx)


def test_range_partitioned_keeps_all_rows(spark):
    df = spark.createDataFrame([(v,) for v in [None, 1, 5, 10 ** 13, -7] * 3], "timestamp bigint")
    out = range_partitioned(df, "timestamp", 0, 10, 3)
    assert sorted(map(str, out.collect())) == sorted(map(str, df.collect()))
