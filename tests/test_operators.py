"""Operators checked against brute-force versions on small invented rows."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from visitlake.operators.cooccurrence import pair_counts
from visitlake.operators.joins import left_join_on_key
from visitlake.operators.sequences import running_count, with_neighbours


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"v{rng.randint(0, 60)}", f"i{rng.randint(0, 12)}") for _ in range(600)]
    rows += [("hot", f"i{k}") for k in range(13)] * 20
    rows += [(None, "i1"), ("v1", None)]
    df = spark.createDataFrame(rows, "g string, item string").repartition(5)
    got = {(r.a, r.b): r.groups for r in pair_counts(df).collect()}
    groups: dict[str, set] = {}
    for g, i in rows:
        if g is not None and i is not None:
            groups.setdefault(g, set()).add(i)
    want = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_cross_pair_counts_match_brute_force(spark):
    rng = random.Random(3)
    left = [(f"v{rng.randint(0, 30)}", f"c{rng.randint(0, 5)}") for _ in range(200)]
    right = [(f"v{rng.randint(0, 30)}", f"d{rng.randint(0, 8)}") for _ in range(300)]
    a = spark.createDataFrame(left, "g string, item string")
    b = spark.createDataFrame(right, "g string, item string")
    got = {(r.a, r.b): r.groups for r in pair_counts(a, b).collect()}
    la, rb = {}, {}
    for g, i in left:
        la.setdefault(g, set()).add(i)
    for g, i in right:
        rb.setdefault(g, set()).add(i)
    want = Counter()
    for g in la.keys() & rb.keys():
        for x in la[g]:
            for y in rb[g]:
                want[(x, y)] += 1
    assert got == dict(want)


def _visits(spark):
    rng = random.Random(11)
    rows = []
    for n in range(400):
        hn = "busy" if n % 3 == 0 else f"p{rng.randint(0, 20)}"
        day = f"2025-0{rng.randint(4, 9)}-{rng.randint(10, 28)}"
        t = None if rng.random() < 0.1 else f"{rng.randint(8, 16):02d}:00:00"
        rows.append((f"vn{n:04d}", hn, day, t, rng.choice(["10", "20", None])))
    df = spark.createDataFrame(rows, "vn string, hn string, day string, vsttime string, pttype string")
    return df.withColumn("vstdate", F.to_date("day")).drop("day"), rows


def _order():
    return [F.col("vstdate").asc(), F.col("vsttime").asc_nulls_first(), F.col("vn").asc()]


def test_neighbours_equal_plain_window(spark):
    from pyspark.sql import Window
    df, _ = _visits(spark)
    got = with_neighbours(df, "hn", "vstdate", _order(), ["vn", "pttype"])
    w = Window.partitionBy("hn").orderBy(*_order())
    want = df.select("vn", F.lag("vn").over(w).alias("p"), F.lead("vn").over(w).alias("n"),
                     F.lag("pttype").over(w).alias("pp"))
    g = {r.vn: (r.prev_vn, r.next_vn, r.prev_pttype) for r in got.collect()}
    assert g == {r.vn: (r.p, r.n, r.pp) for r in want.collect()}


def test_running_count_equals_plain_window(spark):
    from pyspark.sql import Window
    df, _ = _visits(spark)
    df = df.withColumn("flag", F.col("pttype").isNull())
    got = running_count(df, "hn", "vstdate", _order(), "flag", "k")
    w = Window.partitionBy("hn").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("vn", F.sum(F.col("flag").cast("long")).over(w).alias("k"))
    assert {r.vn: r.k for r in got.collect()} == {r.vn: r.k for r in want.collect()}


def test_left_join_on_key_keeps_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), (None, 4)], "k string, x int")
    dim = spark.createDataFrame([("a", "A")], "dk string, name string")
    got = sorted((r.x, r.name) for r in left_join_on_key(df, dim, "k", "dk").collect())
    assert got == [(1, "A"), (2, None), (3, None), (4, None)]
