"""Cluster linkage, sampling and sketches against exact versions."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.worked import sources
from visitlake.operators.components import connected_components
from visitlake.plans import approx, patients
from visitlake.schemas import SOURCE_SCHEMAS
from visitlake.sources.tables import Sources


def test_person_clusters_are_connected_components(spark):
    # Invented registrations: national ids and patient numbers are made up.
    rows = [
        (1, "H1", " 111", None), (2, "H2", "111 ", None), (3, "H2", None, None), (4, "H9", "222", None),
        (5, "H5", "", None), (6, "H6", "", None), (7, None, "333", None), (8, None, "333", None),
        (9, "H9", None, None), (10, "H10", "444", None),
    ]
    persons = spark.createDataFrame(
        [(pid, hn, cid, None, None, None, None, None, None, b) for pid, hn, cid, b in rows],
        SOURCE_SCHEMAS["persons"])
    got = {r.person_id: (r.cluster_id, r.cluster_size)
           for r in patients.person_duplicate_clusters(Sources.of(spark, persons=persons)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 9: (4, 2), 7: (7, 2), 8: (7, 2)}


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links.unionAll(spark.createDataFrame([(900, 901), (901, 901)], links.schema))).collect()
    assert {(r.node, r.component) for r in got} == {(i, 1) for i in range(2, 401)} | {(901, 900)}


def test_audit_sample_is_repeatable_and_sized(spark):
    header = spark.range(20000).select(F.format_string("vn%06d", "id").alias("hdc_date"),
                                       F.lit("2025-07-01").alias("date_serv"), F.lit("1").alias("pid"),
                                       F.lit("1100").alias("instype"))
    a = {r.hdc_date for r in approx.audit_sample(header).collect()}
    b = {r.hdc_date for r in approx.audit_sample(header.repartition(7)).collect()}
    assert a == b
    n = 20000
    assert abs(len(a) - 0.02 * n) <= 4 * math.sqrt(0.02 * 0.98 * n)


def test_percentiles_within_rank_error(spark, sf001):
    t = Sources(spark, sf001)
    costs = approx.visit_costs(t).withColumn("month", F.date_format("vstdate", "yyyy-MM")).toPandas()
    got = {r.month: r for r in approx.visit_cost_percentiles(t).collect()}
    for month, g in costs.groupby("month"):
        vals = sorted(float(x) for x in g["cost"])
        n = len(vals)
        assert got[month].visits == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_patients_within_two_percent(spark, sf001):
    t = Sources(spark, sf001)
    exact = {r.month: r.n for r in t.visits.where(F.col("hn").isNotNull())
             .groupBy(F.date_format("vstdate", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("hn").alias("n")).collect()}
    for r in approx.distinct_patients_approx(t).collect():
        assert abs(r.patients_estimate - exact[r.month]) <= 0.02 * exact[r.month]


def test_heavy_hitters_cover_every_one_percent_item(spark, sf001):
    t = Sources(spark, sf001)
    c = t.charges.where(F.col("icode").isNotNull())
    total = c.count()
    shares = {r.icode: r.n / total for r in c.groupBy("icode").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.icode: r.share_estimate for r in approx.heavy_hitter_items_approx(t).collect()}
    assert {i for i, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[i] >= 0.005 and abs(s - shares[i]) <= 0.002 for i, s in got.items())


def test_worked_sources_build(spark):
    assert sources(spark).visits.count() == 1
