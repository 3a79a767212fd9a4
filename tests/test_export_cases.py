"""The hand-worked visit and its edge cases, one change at a time."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.worked import D, EXPECTED_EXPORT, ID, PARAMS, TS, base_rows, sources
from visitlake.plans import charges, diagnoses, export, procedures
from visitlake.schemas import EXPORT_COLUMNS


def export_rows(spark, rows=None):
    return [r.asDict() for r in export.visit_export(sources(spark, rows), PARAMS).collect()]


def one(spark, rows):
    out = export_rows(spark, rows)
    assert len(out) == 1
    return out[0]


def test_worked_visit(spark):
    row = one(spark, base_rows())
    assert list(row) == list(EXPORT_COLUMNS)
    assert row == EXPECTED_EXPORT


@pytest.mark.parametrize("table", ["persons"])
def test_missing_person_drops_visit(spark, table):
    rows = base_rows()
    rows[table] = []
    assert export_rows(spark, rows) == []


@pytest.mark.parametrize("column,index", [("seq_id", 8), ("cc", 9)])
def test_missing_sequence_or_screening_drops_visit(spark, column, index):
    rows = base_rows()
    v = list(rows["visits"][0])
    v[index] = None
    rows["visits"] = [tuple(v)]
    assert export_rows(spark, rows) == []


def test_second_registration_keeps_lowest_person(spark):
    rows = base_rows()
    rows["persons"].append((43, ID, "9999999999999", "Dr", "C", "D", "2", "1", "2", None))
    row = one(spark, rows)
    assert (row["pid"], row["sex"], row["nation"], row["hn"]) == ("000000042", "1", "099", "xxx")


def test_null_cid_masks_nothing(spark):
    rows = base_rows()
    p = list(rows["persons"][0])
    p[2] = None
    rows["persons"] = [tuple(p)]
    row = one(spark, rows)
    assert row["hn"] == ID
    assert row["insid"] == "Basic|0000000000001"
    assert row["cid"] == "xxx"


def test_unknown_scheme_and_null_card_give_blank_insid(spark):
    rows = base_rows()
    v = list(rows["visits"][0])
    v[4], v[5] = "99", None
    rows["visits"] = [tuple(v)]
    row = one(spark, rows)
    assert row["insid"] == "" and row["instype"] is None
    v[4], v[5] = "10", ""
    rows["visits"] = [tuple(v)]
    assert one(spark, rows)["insid"] == "Basic|"


def test_complaint_breaks_and_length(spark):
    rows = base_rows()
    v = list(rows["visits"][0])
    v[9] = "a\r\nb\n\rc"
    rows["visits"] = [tuple(v)]
    assert one(spark, rows)["chiefcomp"] == "a b  c"
    v[9] = "ปวด" * 100
    rows["visits"] = [tuple(v)]
    cut = one(spark, rows)["chiefcomp"]
    assert len(cut) == 255 and ("ปวด" * 100).startswith(cut)


def test_long_person_id_and_blank_nationality(spark):
    rows = base_rows()
    p = list(rows["persons"][0])
    p[0], p[7] = 1234567890, ""
    rows["persons"] = [tuple(p)]
    row = one(spark, rows)
    assert (row["pid"], row["nation"]) == ("123456789", "000")


def test_diagnosis_list_ordered_by_type(spark):
    rows = base_rows()
    rows["diagnoses"] = [("V1", ID, D, "1", "Z00", "D1"), ("V1", ID, D, "2", "A09", "D1"), ("V1", ID, D, "3", "Z00", "D1")]
    row = one(spark, rows)
    assert (row["list_diag_code"], row["count_diag_use"]) == ("Z00,A09", "2")


@pytest.mark.parametrize("diag,expected", [
    ([("V1", ID, D, "1", "E11", "D2"), ("V1", ID, D, "2", "I10", "D1")], "0"),
    ([("V1", ID, D, "1", "e149", "D3")], "1"),
    ([("V1", ID, D, "1", "E15", "D1")], "0"),
])
def test_doctor_dm_needs_one_row(spark, diag, expected):
    rows = base_rows()
    rows["providers"].append(("D3", "Cy", "Z", "011", "Physician II", []))
    rows["diagnoses"] = diag
    assert one(spark, rows)["doctor_dm"] == expected


def test_no_principal_then_no_diagnosis(spark):
    rows = base_rows()
    rows["diagnoses"] = [("V1", ID, D, "2", "I10", "D2")]
    row = one(spark, rows)
    assert row["pdx"] is None and row["list_diagnosis_provider"] is None and row["count_diag_use"] == "1"
    rows["diagnoses"] = []
    row = one(spark, rows)
    assert row["count_diag_use"] is None and row["doctor_dm"] is None and row["list_diag_code"] is None


@pytest.mark.parametrize("costs,expected", [
    ((Decimal("1.239"),), "1.23"), ((Decimal("-1.239"),), "-1.23"), ((Decimal("5"),), "5.00"),
])
def test_money_is_truncated(spark, costs, expected):
    rows = base_rows()
    rows["charges"] = [("V1", ID, D, "S1", 1, c, Decimal("1.000"), None, None, TS) for c in costs]
    assert one(spark, rows)["cost"] == expected


def test_repeated_drug_line_listed_once_summed_twice(spark):
    rows = base_rows()
    rows["charges"] = [rows["charges"][0], rows["charges"][0]]
    row = one(spark, rows)
    assert (row["count_drug_use"], row["pay_price"]) == ("1", "9.00")
    assert row["list_drug_name"] == "metformin|qty=3|sum_price=4.500"


def test_no_drug_then_no_charge(spark):
    rows = base_rows()
    rows["charges"] = [rows["charges"][1]]
    row = one(spark, rows)
    assert (row["count_drug_use"], row["pay_price"], row["actualpay"]) == ("0", "0.00", "0.00")
    assert row["list_drug_name"] is None and row["list_drug_provider"] is None
    rows["charges"] = []
    row = one(spark, rows)
    assert row["cost"] is None and row["count_drug_use"] is None


@pytest.mark.parametrize("codes,expected", [
    (("A1", "B2", "C3", "D4"), "A1"), (("", "B2", "C3", "D4"), "B2"), (("", "", "C3", "D4"), "C3"),
    (("", "", "", "D4"), "D4"), (("", "", "", ""), None),
])
def test_general_code_fallback(spark, codes, expected):
    rows = base_rows()
    rows["dental_events"] = []
    rows["operation_codes"] = [(1, "op", codes[0], codes[2])]
    rows["operation_areas"] = [(5, "area", codes[3])]
    rows["operations"] = [("V1", dt.datetime(2025, 7, 10, 10), "D1", codes[1], 1, 5)]
    got = [r.procedure_code for r in procedures.procedure_lines(sources(spark, rows), PARAMS).collect()]
    assert got == ([] if expected is None else [expected])


def test_dental_blank_code_wins(spark):
    rows = base_rows()
    rows["dental_codes"] = [("T1", "scaling", "", "2309", "Y")]
    row = one(spark, rows)
    assert (row["list_procedure_code"], row["count_procedure_use"]) == (",9357", "2")


def test_same_code_from_both_sources(spark):
    rows = base_rows()
    rows["dental_codes"] = [("T1", "scaling", "9357", None, "Y")]
    row = one(spark, rows)
    assert (row["count_procedure_use"], row["list_procedure_provider"], row["has_dent"]) == ("1", "[D1]Ann,[D2]Bo", "0")


def test_more_children_do_not_change_money(spark):
    rows = base_rows()
    rows["diagnoses"] += [("V1", ID, D, "2", f"J0{i}", "D2") for i in range(5)]
    rows["operations"] += [("V1", dt.datetime(2025, 7, 10, 11), "D1", f"99{i}", None, None) for i in range(3)]
    row = one(spark, rows)
    assert (row["cost"], row["price"], row["pay_price"], row["actualpay"]) == ("10.99", "54.50", "4.50", "0.99")


def test_window_edges(spark):
    rows = base_rows()
    rows["dental_events"] = []
    rows["operations"] = [("V1", dt.datetime(2025, 7, 31, 23, 59, 59), "D1", "A1", None, None),
                          ("V1", dt.datetime(2025, 8, 1, 0, 0, 0), "D1", "B1", None, None)]
    rows["charges"].append(("V1", ID, dt.date(2025, 8, 1), "S9", 1, Decimal("100"), Decimal("100"), None, None, TS))
    row = one(spark, rows)
    assert row["list_procedure_code"] == "A1"
    assert row["cost"] == "10.99"


def test_diagnosis_type_variants(spark):
    rows = base_rows()
    rows["diagnoses"] = [("V1", ID, D, t, c, "D1") for t, c in
                         ((" 1", "A01"), ("01", "B01"), ("1.0", "C01"), ("", "D01"), (None, "E01"), ("x", "F01"))]
    d = diagnoses.diagnosis_rollup(sources(spark, rows), PARAMS).collect()[0]
    assert d.pdx == "A01,B01"
    assert d.list_diag_code == "C01,D01,E01,F01,A01,B01"


def test_drug_provider_through_login_ignoring_case(spark):
    rows = base_rows()
    rows["charges"] = [("V1", ID, D, "M1", 3, Decimal("0.333"), Decimal("4.500"), None, "U2", TS)]
    d = charges.drug_rollup(sources(spark, rows), PARAMS).collect()[0]
    assert (d.list_drug_provider, d.list_drug_doctor_code) == ("[D2]Bo", "D2")
