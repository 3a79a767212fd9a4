"""Learned jobs judged on held-out data."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from visitlake.plans import models
from visitlake.schemas import SOURCE_SCHEMAS
from visitlake.sources.tables import Sources


def test_classifier_beats_majority_by_ten_points(spark, sf001):
    t = Sources(spark, sf001)
    pred = models.complaint_chapter_classifier(t).toPandas()
    ex = models.chapter_examples(t).toPandas()
    test = ex[ex.vn.str[-1].isin(["0", "1"])].merge(pred, on="vn", how="left")
    assert len(test) == len(pred)
    accuracy = (test.chapter == test.predicted_chapter).mean()
    majority = test.chapter.value_counts(normalize=True).iloc[0]
    assert accuracy >= majority + 0.10


def test_uncoded_visits_are_predicted_too(spark, sf0001):
    t = Sources(spark, sf0001)
    uncoded = t.replace(diagnoses=t.diagnoses.withColumn(
        "icd10", F.when(F.substring("vn", -1, 1) != "0", F.col("icd10"))))
    rows = lambda s: {r.vn for r in models.complaint_chapter_classifier(s).collect()}
    assert rows(uncoded) == rows(t)


@pytest.mark.parametrize("month", [8, 9, 10])
def test_forecast_beats_last_week_baseline(spark, sf001, month):
    t = Sources(spark, sf001)
    start = dt.date(2025, month, 1)
    f = models.daily_visit_forecast(t, start, dt.date(2025, month + 1, 1) - dt.timedelta(days=1)).toPandas()
    counts = t.visits.groupBy("vstdate").agg(F.count(F.lit(1)).alias("n")).toPandas().set_index("vstdate")["n"]
    f["actual"] = f.day.map(lambda d: counts.get(d, 0))
    f["weekday"] = f.day.map(lambda d: d.weekday())
    last_monday = start - dt.timedelta(days=start.weekday() + 7)
    base = {d.weekday(): counts.get(d, 0) for d in pd.date_range(last_monday, periods=7).date}
    w = f[f.weekday < 5]
    model_mae = (w.predicted_visits - w.actual).abs().mean()
    base_mae = (w.weekday.map(base) - w.actual).abs().mean()
    assert model_mae <= 1.2 * base_mae


def test_odd_charge_lines_score_above_normal_ones(spark):
    # Made-up visits and lines: coughs get syrup, sprains get bandages, everyone pays the fee.
    day, at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 9)
    visits = [(f"v{i}", "h", day, "09:00:00", None, None, None, None, i, "cough since Monday" if i % 2 else "sprain of the wrist") for i in range(400)]
    line = lambda vn, item, qty, price: (vn, "h", day, item, qty, Decimal(1), price if price is None else Decimal(price), None, None, at)
    normal = [line(f"v{i}", "fee", 1, 50) for i in range(400)]
    normal += [line(f"v{i}", *(("syrup", 2 + i % 3, 10 * (2 + i % 3)) if i % 2 else ("bandage", 1, 30))) for i in range(400)]
    odd = {"fee not billed": line("v1", "fee", 1, 0), "fee refunded": line("v2", "fee", 1, -50), "dear fee": line("v3", "fee", 1, 5000),
           "much syrup": line("v5", "syrup", 300, 3000), "free syrup": line("v7", "syrup", 3, 0), "bandage for a cough": line("v9", "bandage", 1, 30)}
    blank = [line(None, "fee", None, None), line("nobody", "rare", 0, None)]
    t = Sources.of(spark, visits=spark.createDataFrame(visits, SOURCE_SCHEMAS["visits"]),
                   charges=spark.createDataFrame([*normal, *odd.values(), *blank], SOURCE_SCHEMAS["charges"]),
                   drugs=spark.createDataFrame([("syrup", "Syrup", "ml", Decimal(5), Decimal(10))], SOURCE_SCHEMAS["drugs"]))
    rows = models.charge_anomaly_scores(t).collect()
    assert len(rows) == len(normal) + len(odd) + len(blank)
    score = {(r.vn, r.icode, r.qty, r.sum_price): r.anomaly_score for r in rows}
    key = lambda r: (r[0], r[3], r[4], r[6])
    assert min(score[key(r)] for r in odd.values()) > 2 * max(score[key(r)] for r in normal)
    assert [(r.anomaly_score, r.unknown_visit) for r in rows if r.vn not in {v[0] for v in visits}] == [(0.0, 1)] * 2
