"""Caps, splits and shuffles are exact, stable and independent of partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from simwatch.operators.sampling import cap_rows, holdout_side, shuffle_rows


def _rows(spark, n=3000):
    # repeated rows and a skewed label on purpose
    data = [(f"c{i % 700}", float(i % 13), 1.0 if i % 5 == 0 else 0.0) for i in range(n)]
    return spark.createDataFrame(data, "iccid string, x double, label double")


def test_cap_rows_per_group_is_exact_and_stable(spark):
    df = _rows(spark)
    counts = Counter(r["label"] for r in df.collect())
    a = cap_rows(df, 400, seed=3, by=("label",))
    b = cap_rows(df.repartition(7), 400, seed=3, by=("label",))
    got = Counter(r["label"] for r in a.collect())
    assert got == {k: min(400, v) for k, v in counts.items()}
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    assert not (Counter(map(tuple, a.collect())) - Counter(map(tuple, df.collect())))


def test_cap_rows_keeps_everything_under_the_cap(spark):
    df = _rows(spark, 50)
    assert cap_rows(df, 1000).count() == 50


def test_holdout_is_per_card_and_near_fraction(spark):
    df = spark.range(5000).select(F.concat(F.lit("card"), F.col("id").cast("string")).alias("iccid"))
    sides = df.select("iccid", holdout_side("iccid", 0.4, 4).alias("side"))
    share = sides.where(F.col("side") == "test").count() / 5000
    assert abs(share - 0.4) < 0.03
    again = df.repartition(5).select("iccid", holdout_side("iccid", 0.4, 4).alias("side"))
    assert sorted(map(tuple, sides.collect())) == sorted(map(tuple, again.collect()))


def test_shuffle_keeps_the_bag_and_is_seeded(spark):
    df = _rows(spark, 500)
    a = shuffle_rows(df, seed=1).collect()
    b = shuffle_rows(df.repartition(3), seed=1).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert Counter(tuple(r)[:3] for r in a) == Counter(map(tuple, df.collect()))
    keys = [r["order_key"] for r in a]
    assert keys == sorted(keys) and all(0.0 <= k < 1.0 for k in keys)
