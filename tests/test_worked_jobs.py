"""Jobs checked against rows worked out by hand from the made-up visit and a few odd rows."""

import datetime as dt
import json
from decimal import Decimal

from tests.worked import ID, PARAMS, TS, D, base_rows, sources
from visitlake.plans import charges, delivery, quality, utilization
from visitlake.schemas import EXPORT_COLUMNS

AUGUST = dt.date(2025, 8, 2)


def _line(vn, item, qty, price, **other):
    given = {"vstdate": D, "cost": Decimal("1.000"), "doctor": "D1", "staff": "u2"} | other
    return (vn, None, given["vstdate"], item, qty, given["cost"], price and Decimal(price), given["doctor"], given["staff"], TS)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_drug_list_as_json(spark):
    rows = base_rows()
    rows["drugs"] += [("M2", 'Gel "A", cold ', "tube", None, None), ("M3", None, "tab", None, None)]
    rows["charges"] += [_line("V1", "M2", 1, "2.5"), _line("V1", "M2", 1, "2.5"), _line("V1", "M3", 1, "9"), _line("V1", "M1", 1, "4", vstdate=AUGUST),
                        _line("V2", "M3", 1, "1"), _line(None, "M1", 1, "1"), _line("V3", "M1", 10, "15")]
    got = {r.vn: json.loads(r.drug_json) for r in charges.drug_list_json(sources(spark, rows), PARAMS).collect()}
    assert got == {"V1": [{"name": 'gel "a", cold ', "qty": 1, "sum_price": "2.500"}, {"name": "metformin", "qty": 3, "sum_price": "4.500"}],
                   "V3": [{"name": "metformin", "qty": 10, "sum_price": "15.000"}]}


def test_source_validation_counts_and_keeps_failures(spark, tmp_path):
    rows = base_rows()
    rows["visits"] += [("V2", "nobody", D, "10:00:00", "99", None, None, None, None, None), ("V2", ID, D, "10:00:00", None, None, None, None, 9, "x")]
    rows["diagnoses"] += [rows["diagnoses"][0]] * 2 + [(None, None, D, " 1 ", "I10", None), ("V9", None, D, "x", "I10", "D1")]
    rows["charges"] += [_line("V1", "S1", None, "5", vstdate=AUGUST), _line(None, "S1", 1, None)]
    got = _rows(quality.source_validation(sources(spark, rows), str(tmp_path / "q")))
    count = lambda table, total, **bad: {(table, rule, n, total) for rule, n in bad.items()}
    assert got == (count("visits", 3, vn_repeated=2, seq_missing=1, complaint_missing=1, scheme_unknown=2, patient_unknown=1)
                   | count("diagnoses", 7, vn_unknown=2, type_invalid=1, provider_unknown=1, repeated_row=2)
                   | count("charges", 4, vn_unknown=1, repeated_row=0, qty_missing=1, amount_missing=1, posted_late=1))
    kept = spark.read.parquet(str(tmp_path / "q" / "visits"))
    assert {(r.vn, r.rule) for r in kept.where("rule LIKE '%missing'").collect()} == {("V2", "seq_missing"), ("V2", "complaint_missing")}


def test_provider_workload(spark):
    rows = base_rows()
    rows["diagnoses"] += [("V2", None, D, "1", "I10", "D1"), (None, None, D, "1", "I10", "D1"), ("V1", None, AUGUST, "1", "I10", "D1")]
    rows["dental_events"] += rows["dental_events"]
    rows["charges"] += [_line("V1", "M1", 1, "1", staff="U2"), _line("V1", "M1", 1, "1", staff="stranger")]
    assert _rows(utilization.provider_workload(sources(spark, rows))) == {
        ("D1", "2025-07", 2, 1, 0), ("D1", "2025-08", 1, 0, 0), ("D2", "2025-07", 1, 2, 2)}


def test_where_procedure_codes_come_from(spark):
    rows = base_rows()
    rows["dental_codes"] += [("T2", "", "", "2309", None), ("T3", "", None, "2309", None), ("T4", "", None, None, None)]
    rows["dental_events"] += [("V1", D, "D1", t) for t in ("T2", "T3", "T4", "T9")]  # T9 is in no catalogue: left out
    rows["operation_codes"] += [(2, "", "8888", "7777"), (3, "", None, "7777")]
    rows["operation_areas"] = [(5, "", "6666"), (6, "", "")]
    begin = dt.datetime(2025, 7, 10)
    rows["operations"] += [("V1", begin, "D1", icd9, code, area) for icd9, code, area in [
        ("1111", 2, 5), ("", 3, 5), (None, 1, 5), ("", None, 5), ("", None, 6), (None, 99, None)]]
    assert _rows(utilization.procedure_code_source_mix(sources(spark, rows))) == {
        ("dental", "operation_code", 2, 1), ("dental", "icd9cm", 1, 0), ("dental", "none", 1, 0),
        ("eroper", "code_icd9cm", 1, 0), ("eroper", "row_icd9", 1, 0), ("eroper", "code_icd10tm", 2, 0),
        ("eroper", "area_code", 1, 0), ("eroper", "none", 2, 0)}


def test_review_by_service(spark):
    # Made-up export rows; columns that are not named are NULL.
    some = [{"hospcode": "00001", "count_diag_use": "1", "pdx": "I10", "count_drug_use": "2", "count_procedure_use": "1", "doctor_dm": "1", "cost": "5.00"},
            {"hospcode": "00001", "count_diag_use": "1", "count_drug_use": "0", "doctor_dm": "0", "cost": "0.00"}, {"hospcode": "00002"}]
    export = spark.createDataFrame([tuple(r.get(c) for c in EXPORT_COLUMNS) for r in some], ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    assert _rows(delivery.review_by_service(export)) == {("00001", 2, 2, 1, 1, 1, 1, 0), ("00002", 1, 0, 0, 0, 0, 0, 1)}
