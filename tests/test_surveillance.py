"""Readable national ids in the export, the drug forecast, and busy patients."""

import datetime as dt

from pyspark.sql import functions as F

from tests.worked import PARAMS, base_rows, sources
from visitlake.plans import export, models, surveillance
from visitlake.schemas import EXPORT_COLUMNS
from visitlake.sources.tables import Sources


def test_ids_are_found_however_they_are_split(spark):
    # Made-up ids that belong to no one.
    known, other = "0000000000001", "0000000000002"
    cells = {"hn": known, "insid": f"Basic|0-0000-00000-00-1, {other}; {known}", "chiefcomp": f"id {other}9 too long", "seq": None}
    rows = spark.createDataFrame([tuple(cells.get(c, "V1" if c == "hdc_date" else "") for c in EXPORT_COLUMNS)],
                                 ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    persons = spark.createDataFrame([(known + " ",), (known,), (None,)], "cid string")
    got = {tuple(r) for r in surveillance.national_id_leaks(rows, persons).collect()}
    assert got == {("V1", "hn", 1, 1), ("V1", "insid", 2, 1)}


def test_drug_forecast_is_about_as_good_as_the_daily_average(spark, sf001):
    t, start, end = Sources(spark, sf001), dt.date(2025, 10, 1), dt.date(2025, 10, 31)
    forecast = {r.icode: r.predicted_qty for r in models.drug_demand_forecast(t, start, end).collect()}
    assert len(forecast) == t.drugs.count() and None not in forecast.values()
    sums = lambda a, b: {r[0]: r[1] or 0 for r in t.charges.where(F.col("vstdate").between(a, b)).groupBy("icode").agg(F.sum("qty")).collect()}
    actual, earlier = sums(start, end), sums(dt.date(2025, 4, 1), dt.date(2025, 9, 30))
    error = lambda guess: sum(abs(guess(i) - actual.get(i, 0)) for i in forecast)
    assert error(forecast.get) <= 1.1 * error(lambda i: earlier.get(i, 0) * 31 / 183)
    unchanged = t.replace(charges=t.charges.where(F.col("vstdate") < start))
    assert {r.icode: r.predicted_qty for r in models.drug_demand_forecast(unchanged, start, end).collect()} == forecast


def test_every_visit_of_a_busy_patient_takes_the_first_registration(spark):
    rows = base_rows()
    first = rows["visits"][0]
    rows["visits"] = [(f"V{i}", *first[1:8], i, first[9]) for i in range(300)]
    rows["persons"].append((41, *rows["persons"][0][1:3], "Dr", *rows["persons"][0][4:]))
    got = export.visit_header(sources(spark, rows), PARAMS).collect()
    assert len({r.hdc_date for r in got}) == len(got) == 300
    assert {(r.pid, r.patient_pname) for r in got} == {("000000041", "Dr")}
