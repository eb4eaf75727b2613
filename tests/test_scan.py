"""Block-wise running aggregates and top-k against brute force."""

import random

from pyspark.sql import functions as F

from logtrial.operators.scan import running_aggregates, top_k


def test_running_aggregates_cross_blocks(spark):
    rnd = random.Random(11)
    data = []
    for g in ("a", "b", "c"):
        for i in range(1, rnd.randint(5, 60)):
            data.append((g, i, rnd.choice([None, rnd.randint(-5, 20)])))
    df = spark.createDataFrame(data, "g string, i long, v long")
    for inclusive in (True, False):
        out = running_aggregates(
            df, ["g"], "i", [("v", "sum", "s"), ("v", "max", "m"), ("v", "min", "n")], inclusive=inclusive, bucket_size=4
        ).collect()
        for r in out:
            prior = [x for (g, i, x) in data if g == r.g and (i <= r.i if inclusive else i < r.i) and x is not None]
            assert r.s == sum(prior)
            assert r.m == (max(prior) if prior else None)
            assert r.n == (min(prior) if prior else None)


def test_top_k_ties_and_groups(spark):
    data = [("x", "b", 3), ("x", "a", 3), ("x", "c", 1), ("y", "z", 1)]
    df = spark.createDataFrame(data, "g string, w string, n long")
    got = top_k(df, ["g"], [F.col("n").desc(), F.col("w").asc()], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.w) for r in got] == [("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z")]
    top = top_k(df, [], [F.col("n").desc(), F.col("w").asc()], 3).orderBy("rank").collect()
    assert [r.w for r in top] == ["a", "b", "c"]
