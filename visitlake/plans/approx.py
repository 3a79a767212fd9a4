"""Approximate statistics and sampling.

Percentiles and distinct counts use Spark's mergeable sketches (the
Greenwald-Khanna summary behind ``percentile_approx`` and HyperLogLog++ behind
``approx_count_distinct``), so each task summarizes its rows and only sketches
are shuffled. Item shares are counted exactly: a grouped count with map-side
partial aggregation is as cheap as a sketch when the items are a catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.dates import month_key
from visitlake.functions.money import line_amount
from visitlake.sources.tables import Sources

# Rank error of percentile_approx is about 1/accuracy of the row count.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.005


def visit_costs(t: Sources) -> DataFrame:
    """Per visit: the sum of qty x cost over its charge lines, any date; visits
    whose every product is NULL are left out."""
    per_vn = t.charges.where(F.col("vn").isNotNull()).groupBy(F.col("vn").alias("_c_vn")).agg(
        F.sum(line_amount("qty", "cost")).alias("cost"))
    v = t.visits.select("vn", "vstdate")
    return v.join(per_vn, F.col("vn") == F.col("_c_vn"), "inner").where(F.col("cost").isNotNull()) \
        .select("vn", "vstdate", "cost")


def visit_cost_percentiles(t: Sources) -> DataFrame:
    """Per visit month: the exact number of costed visits and approximate 50th,
    90th and 99th percentiles of visit cost."""
    c = visit_costs(t)
    q = F.percentile_approx(F.col("cost").cast("double"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = c.groupBy(month_key("vstdate").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"), q.alias("_q"))
    return agg.select("month", "visits", *[F.col("_q")[i].cast("double").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_patients_approx(t: Sources) -> DataFrame:
    """Per visit month, an estimate of the number of distinct patients."""
    v = t.visits.where(F.col("hn").isNotNull())
    return v.groupBy(month_key("vstdate").alias("month")).agg(
        F.approx_count_distinct("hn", DISTINCT_RSD).cast("double").alias("patients_estimate"))


def heavy_hitter_items_approx(t: Sources, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of all charge lines, with their share."""
    c = t.charges.where(F.col("icode").isNotNull())
    per = c.groupBy("icode").agg(F.count(F.lit(1)).alias("_n"))
    total = c.select(F.count(F.lit(1))).scalar()
    share = (F.col("_n") / total).cast("double")
    return per.select("icode", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)


def uniform_draw(seed: int, *keys: str) -> F.Column:
    """A pseudo-random number in [0, 1) that depends only on the seed and the
    row's keys, so a rerun draws the same rows whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") * (1.0 / (1 << 53))


def audit_sample(header: DataFrame, fraction: float = 0.02, seed: int = 20250801) -> DataFrame:
    """Each exported visit is drawn independently with probability ``fraction``."""
    return header.where(uniform_draw(seed, "hdc_date") < fraction).select("hdc_date", "date_serv", "pid", "instype")
