"""Diseases, drugs and registrations against plain versions, on clinic tables and on small rows made up here."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.worked import PARAMS, base_rows, sources
from visitlake.plans import diagnoses, dispensing, illness, registrations, sharing
from visitlake.schemas import SOURCE_SCHEMAS
from visitlake.sources.tables import Sources
from visitlake.streaming import surges

DAY = dt.date(2025, 6, 2)
day = lambda n: DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def clinic(spark, sf001):
    return Sources(spark, sf001)


def made_up(spark, **tables):
    """Sources with some tables replaced; rows may leave out their last columns."""
    rows = base_rows() | {name: [] for name in ("visits", "persons", "diagnoses", "charges")}
    return sources(spark, rows | {name: [tuple(r) + (None,) * (len(SOURCE_SCHEMAS[name]) - len(r)) for r in data] for name, data in tables.items()})


def test_rows_with_diabetes_from_a_physician_are_counted_one_by_one(spark):
    rows = base_rows()
    own = lambda kind, code, doctor: ("V1", None, PARAMS.start, kind, code, doctor)
    # Twice the same row, a lower-case code, another disease, a nurse, and an unknown provider.
    rows["diagnoses"] = [own("1", "E119", "D1"), own("1", "E119", "D1"), own("4", "e149 ", "D1"), own("2", "I10", "D1"), own("1", "E119", "D2"), own("1", "E119", "?"),
                         ("V2", None, PARAMS.start, "1", "E10", "D2"), (None, None, PARAMS.start, "1", "E10", "D1")]
    got = {tuple(r) for r in diagnoses.diabetes_by_physician(sources(spark, rows), PARAMS).select("vn", "doctor_dm", "dm_rows").collect()}
    assert got == {("V1", 1, 3), ("V2", 0, 0)}


def test_charges_follow_the_latest_diagnosis(spark):
    visits = [("V1", "A", day(0)), ("V2", "A", day(5)), ("V3", "B", day(0))]
    found = [("V1", None, day(0), "1", "i10 "), ("V1", None, day(0), "1", "E119"), ("V1", None, day(0), "2", "A00"), ("V2", None, day(5), "01", "J00"), ("V2", None, day(6), "1", "")]
    line = lambda vn, n, price, qty=2: (vn, None, day(n), "S1", qty, Decimal("1.500"), price)
    charges = [line("V1", 0, Decimal(10)), line("V1", 4, Decimal(1)), line("V1", 4, Decimal(1)), line("V2", 5, None), line("V3", 9, Decimal(7), None), line(None, 1, Decimal(3)), line("V9", 1, None)]
    got = {r.category: tuple(r)[2:] for r in illness.cost_of_illness(made_up(spark, visits=visits, diagnoses=found, charges=charges)).collect()}
    assert got == {"E11": (3, 1, Decimal(12), Decimal(9)), "J00": (1, 1, None, Decimal(3)), None: (3, 1, Decimal(10), Decimal(6))}


def test_progressions(spark, clinic):
    got = {r.progression: (r.length, r.patients, round(r.share, 9)) for r in illness.disease_progressions(clinic).collect()}
    patient = {r.vn: (r.hn, r.vstdate) for r in clinic.visits.select("vn", "hn", "vstdate").collect()}
    starts = defaultdict(dict)
    for r in clinic.diagnoses.collect():
        code = (r.icd10 or "").rstrip(" ").upper()[:3]
        if code and r.vn in patient:
            hn, when = patient[r.vn]
            starts[hn][code] = min(when, starts[hn].get(code, when))
    least = max(10, -(-len(starts) // 100))
    want, frontier = {}, [(c,) for c in {c for s in starts.values() for c in s}]
    codes = [c for (c,) in frontier if sum(c in s for s in starts.values()) >= least]
    frontier = [(c,) for c in codes]
    while frontier:
        longer = []
        for order in (f + (c,) for f in frontier for c in codes if c not in f):
            n = sum(all(c in s for c in order) and all(s[a] < s[b] for a, b in itertools.pairwise(order)) for s in starts.values())
            if n >= least:
                want[">".join(order)] = (len(order), n, round(n / len(starts), 9))
                longer.append(order)
        frontier = longer
    assert got == want and max(n for n, _, _ in want.values()) > 2
    assert illness.disease_progressions(made_up(spark)).count() == 0


def test_regimens(spark, clinic):
    got = {r.regimen: (r.drugs, r.visits, round(r.lift, 9)) for r in dispensing.drug_regimens(clinic).collect()}
    drugs, baskets = {r.icode for r in clinic.drugs.collect()}, defaultdict(set)
    for r in clinic.charges.select("vn", "icode").collect():
        if r.vn is not None and r.icode in drugs:
            baskets[r.vn].add(r.icode)
    least, single, want = max(5, -(-len(baskets) // 1000)), Counter(i for b in baskets.values() for i in b), {}
    for size in range(3, 8):
        found = Counter(s for b in baskets.values() for s in itertools.combinations(sorted(i for i in b if single[i] >= least), size))
        for items, n in found.items():
            if n >= least:
                chance = np.prod([single[i] / len(baskets) for i in items])
                want[",".join(items)] = (size, n, round(n / len(baskets) / chance, 9))
    assert got == want and want
    assert dispensing.drug_regimens(made_up(spark)).count() == 0


def test_overlapping_supplies(spark):
    line = lambda vn, n, qty, staff="u": (vn, None, day(n), "M1", qty, None, None, None, staff)
    charges = [line("V1", 0, 5), line("V1", 0, 5), line("V2", 3, 4), line("V2", 7, 3), line("V2", 9, 1, "v"), line("V2", 9, 1), line("V1", 10, -3), line("V3", 0, 9), line("V9", 0, 9)]
    visits = [("V1", "A", day(0)), ("V2", "A", day(3)), ("V3", "B", day(0))]
    got = {tuple(r) for r in dispensing.overlapping_supplies(made_up(spark, visits=visits, charges=charges)).collect()}
    # Days 3 and 4 are covered twice; the next supply begins the day after the second ends; day 9 is covered three times.
    assert got == {("A", "M1", day(3), day(4), 2, 2), ("A", "M1", day(9), day(9), 3, 2)}


def test_lasting_price_changes_are_found_and_odd_prices_are_not(spark):
    draw = random.Random(5)
    price = {"P1": lambda n: 2.0 if n < 60 else 2.6, "P2": lambda n: 5.0, "P3": lambda n: 10.0 if n < 50 else 8.0 if n < 100 else 12.0}
    lines = []
    for drug, of in price.items():
        for n in range(150):
            if draw.random() < 0.5:
                qty = draw.randint(1, 30)
                odd = draw.choice([0.5, 1.5]) if draw.random() < 0.05 else 1
                lines.append((f"V{n}", None, day(n), drug, qty, None, Decimal(str(round(of(n) * qty * odd, 3)))))
    lines += [("V1", None, day(1), "P2", 0, None, Decimal(5)), ("V1", None, day(1), "P2", 1, None, Decimal(0)), ("V1", None, day(1), "P2", None, None, None)]
    drugs = [(p, p, "tab", Decimal(1), Decimal(1)) for p in price]
    found = dispensing.drug_price_shifts(made_up(spark, charges=lines, drugs=drugs)).collect()
    first = lambda drug, n: min(r[2] for r in lines if r[3] == drug and r[2] >= day(n))
    assert sorted((r.icode, r.shift_day, round(r.price_after / r.price_before, 2)) for r in found) == [
        ("P1", first("P1", 60), 1.3), ("P3", first("P3", 50), 0.8), ("P3", first("P3", 100), 1.5)]


def test_patients_of_any_period(spark, clinic, tmp_path):
    path, visits = str(tmp_path / "summaries"), clinic.visits
    old = clinic.replace(visits=visits.where("vstdate < '2025-09-01'"))
    registrations.store_patient_summaries(old, path)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").rglob("*.parquet")}
    registrations.store_patient_summaries(clinic.replace(visits=visits.where("vstdate >= '2025-09-01'")), path)
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())

    got = {(r.first_month, r.last_month, r.instype): r.patients_estimate for r in registrations.patients_any_period(clinic, path).collect()}
    kind = {r.pttype: r.pttype_std_code for r in clinic.schemes.collect()}
    seen = defaultdict(set)
    for r in visits.collect():
        seen[f"{r.vstdate:%Y-%m}", kind.get(r.pttype)].add(r.hn)
    months, want = sorted({m for m, _ in seen}), {}
    for a, b in itertools.combinations_with_replacement(months, 2):
        for group in {g for _, g in seen}:
            n = len(set().union(*(seen.get((m, group), ()) for m in months if a <= m <= b)))
            if n:
                want[a, b, group] = n
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.03 * n for k, n in want.items())


def test_ids_one_typing_error_apart(spark):
    draw = random.Random(3)
    # Made-up ids, most of them short so that many are close.
    ids = ["".join(draw.choices("0123", k=draw.randint(1, 5))) for _ in range(150)] + ["1234567890123", "1243567890123", "123456789012", "12345678901234", " 1234567890124 ", "ก1", "1ก", "", " ", None]
    rows = [(i, None, cid, None, None, None, None, None, None, day(i % 3) if i % 4 else None) for i, cid in enumerate(ids)]
    got = {tuple(r) for r in registrations.mistyped_national_ids(made_up(spark, persons=rows).persons).collect()}

    def near(a, b):
        if len(a) == len(b):
            off = [i for i in range(len(a)) if a[i] != b[i]]
            return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    born, times = defaultdict(set), Counter()
    for r in rows:
        if r[2] and r[2].strip(" "):
            times[r[2].strip(" ")] += 1
            born[r[2].strip(" ")] |= {r[9]} - {None}
    want = {(a, b, times[a], times[b], int(bool(born[a] & born[b]))) for a, b in itertools.combinations(sorted(times), 2) if near(a, b)}
    assert got == want


def test_release_for_research_singles_nobody_out(spark, clinic):
    rows = sharing.research_release(clinic, "a secret made up for the test").toPandas()
    persons = {r.patient_hn: (r.sex, r.birthday) for r in clinic.persons.orderBy(F.desc("person_id")).collect()}
    patients = {r.hn: persons[r.hn] for r in clinic.visits.select("hn").distinct().collect() if persons.get(r.hn, (None, None))[0] and persons[r.hn][1]}
    assert len(rows) == clinic.visits.where(F.col("hn").isin(list(patients))).count() and rows["patient_code"].nunique() == len(patients)
    years = Counter((sex, born.year) for sex, born in patients.values())
    for (sex, low, high), own in rows.groupby(["sex", "born_from", "born_to"]):
        inside = [years[sex, y] for y in range(low, high + 1)]
        assert own["patient_code"].nunique() == sum(inside) >= 10
        assert not any(sum(inside[:k]) >= 10 and sum(inside[k:]) >= 10 for k in range(1, len(inside)))
    ranges = sorted(set(zip(rows["sex"], rows["born_from"], rows["born_to"])))
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in itertools.pairwise(ranges))
    other = sharing.research_release(clinic).select("patient_code").distinct()
    assert not {r.patient_code for r in other.collect()} & set(rows["patient_code"])


def test_few_patients_are_not_released(spark):
    person = lambda i, sex, year: (i, f"H{i}", None, None, None, None, sex, None, None, year and dt.date(year, 1, 1))
    people = [person(i, "1", 1950 + i) for i in range(12)] + [person(20 + i, "2", 1990) for i in range(9)] + [person(40, None, 1990), person(41, "1", None)]
    visits = [(f"V{p[0]}", p[1], DAY) for p in people]
    got = {tuple(r) for r in sharing.research_release(made_up(spark, persons=people, visits=visits)).select("sex", "born_from", "born_to").collect()}
    assert got == {("1", 1950, 1961)}


def test_lines_without_a_code_are_set_aside(spark, tmp_path):
    rows = base_rows()
    rows["diagnoses"] += [("V1", None, PARAMS.start, "1", " ", "D1"), ("V1", None, PARAMS.start, "1", None, "D1")]
    files = {(r.file, r.code): (r.principal, r.amount, r.price, r.provider) for r in sharing.standard_service_files(sources(spark, rows), PARAMS, str(tmp_path)).collect()}
    assert files == {("diagnosis_opd", "E119"): (1, None, None, "D1"), ("diagnosis_opd", "I10"): (0, None, None, "D2"), ("drug_opd", "M1"): (None, 3, Decimal("4.500"), "D1"),
                     ("procedure_opd", "2330010"): (None, None, None, "D2"), ("procedure_opd", "9357"): (None, None, None, "D1")}
    assert {r.file: r["count"] for r in spark.read.parquet(f"{tmp_path}/uncoded").groupBy("file").count().collect()} == {"diagnosis_opd": 2}
    assert spark.read.parquet(f"{tmp_path}/drug_opd").count() == 1


def test_surges_are_raised_while_the_week_runs(spark, tmp_path):
    """Three deliveries of lines: a surge begins in the second; the third repeats some visits and brings late lines."""
    folder = tmp_path / "charges.parquet"
    t = made_up(spark)
    t.drugs.write.parquet(str(tmp_path / "drugs.parquet"))
    line = lambda vn, service, entered: (vn, None, day(service), "M1", 1, None, None, None, None, dt.datetime.combine(day(entered), dt.time(9)))
    usual = [line(f"U{k}", 7 * k, 7 * k) for k in range(6)]
    deliveries = [usual, [line(f"S{k}", 42, 42) for k in range(6)], [line("S1", 43, 44), line("S9", 44, 44), line("U0", 0, 60), line(None, 42, 44)]]
    results = []
    for rows in deliveries:
        made_up(spark, charges=rows).charges.coalesce(1).write.mode("append").parquet(str(folder))
        results.append({r.week_start: tuple(r)[2:] for r in surges.drug_surge_alerts_live(spark, str(tmp_path), str(tmp_path / "state"), compare_from=day(28)).collect()})
    assert results[0] == {day(7 * k): (1, 0, 1.0 if k > 3 else None, 0) for k in range(6)}
    assert results[1][day(42)] == (6, 0, 1.0, 1) and results[2][day(42)] == (7, 0, 1.0, 1) and results[2][day(0)] == (1, 1, None, 0)
    raised = spark.read.parquet(str(tmp_path / "state" / "alerts")).orderBy("batch").collect()
    assert [(r.week_start, r.visits) for r in raised] == [(day(42), 6), (day(42), 7)]
