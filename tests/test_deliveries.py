"""Text deliveries read back exactly; gathering, merging and backfill rules."""

import datetime as dt

from pyspark.sql import functions as F

from tests.worked import PARAMS, base_rows, sources
from visitlake.params import DATA_SPAN
from visitlake.plans import delivery, export
from visitlake.schemas import EXPORT_COLUMNS, TYPED_EXPORT_SCHEMA
from visitlake.sources.tables import Sources

# Values that a delimited text format must keep apart; all invented.
ODD_VALUES = [None, "", " ", '"', ",", "\t", "|", "ไทย ข้อความ", "\\", 'a"b', "007", "x\ny", "  lead", "\\N"]


def _export_like(spark):
    rows = []
    for i, v in enumerate(ODD_VALUES):
        row = {c: f"{c}{i}" for c in EXPORT_COLUMNS}
        row["hdc_date"] = f"V{i}"
        row["hospcode"] = "07801" if i % 3 else "00001"
        row["chiefcomp"] = v
        row["list_drug_name"] = v
        rows.append(tuple(row[c] for c in EXPORT_COLUMNS))
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_text_delivery_reads_back_exactly(spark, tmp_path):
    df = _export_like(spark)
    back = delivery.export_to_text_files(df, str(tmp_path / "d"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.columns == list(EXPORT_COLUMNS)


def test_consolidate_upsert_and_diff(spark, tmp_path):
    t = sources(spark)
    a = export.visit_export(t, PARAMS)
    later = PARAMS.__class__(start=PARAMS.start, end=PARAMS.end, run_time=dt.datetime(2025, 9, 1, 9),
                             hospcode=PARAMS.hospcode, engine_version="test", definition_version="v1")
    rows = base_rows()
    rows["visits"].append(("V2",) + rows["visits"][0][1:8] + (8, "cough"))
    b = export.visit_export(sources(spark, rows), later)
    delivery.write_delivery(a, str(tmp_path / "A"))
    delivery.write_delivery(b, str(tmp_path / "B"))
    merged = delivery.consolidate(spark, [str(tmp_path / "A"), str(tmp_path / "B"), str(tmp_path / "A")])
    got = {r.hdc_date: r.export_stamp for r in merged.collect()}
    assert got == {"V1": dt.datetime(2025, 9, 1, 9), "V2": dt.datetime(2025, 9, 1, 9)}
    table = str(tmp_path / "table")
    typed = lambda p: delivery.restore_types(delivery.read_delivery(spark, p))
    delivery.upsert(spark, table, typed(str(tmp_path / "A")))
    once = sorted(map(tuple, delivery.upsert(spark, table, typed(str(tmp_path / "B"))).collect()), key=str)
    twice = sorted(map(tuple, delivery.upsert(spark, table, typed(str(tmp_path / "B"))).collect()), key=str)
    assert once == twice == sorted(map(tuple, merged.collect()), key=str)
    diff = {r.hdc_date: (r.change, r.changed_columns) for r in delivery.export_diff(
        delivery.read_delivery(spark, str(tmp_path / "A")), delivery.read_delivery(spark, str(tmp_path / "B"))).collect()}
    assert diff == {"V2": ("added", None)}


def test_backfill_resumes_without_rewriting(spark, tmp_path):
    t = sources(spark)
    out = tmp_path / "bf"
    written = lambda: {p: p.stat().st_mtime_ns for p in out.rglob("*") if p.is_file()}
    # A run that stopped after its first month: June is whole, July has a made-up half-written file.
    delivery.monthly_backfill(t, PARAMS.with_window(dt.date(2025, 6, 1), dt.date(2025, 6, 30)), str(out))
    june = written()
    (out / "month=2025-07").mkdir()
    (out / "month=2025-07" / "part-00000.parquet").write_bytes(b"half")
    span = PARAMS.with_window(dt.date(2025, 6, 1), dt.date(2025, 7, 31))
    assert [r.hdc_date for r in delivery.monthly_backfill(t, span, str(out)).collect()] == ["V1"]
    whole = written()
    assert june and june.items() <= whole.items()
    assert delivery.monthly_backfill(t, span, str(out)).count() == 1
    assert written() == whole


def test_export_is_stored_by_facility(spark, tmp_path):
    df = _export_like(spark)
    back = delivery.store(df, str(tmp_path / "s"), by="hospcode")
    assert {p.name for p in (tmp_path / "s").iterdir() if p.is_dir()} == {"hospcode=07801", "hospcode=00001"}
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_all_months_at_once_equal_each_month_alone(spark, sf0001):
    t = Sources(spark, sf0001)
    alone = [export.visit_export(t, m) for m in PARAMS.with_window(*DATA_SPAN).months()]
    rows = lambda df: [tuple(r) for r in df.collect()]
    together = export.visit_export_by_month(t, PARAMS)
    assert together.columns == list(EXPORT_COLUMNS)
    assert sorted(rows(together), key=str) == sorted((r for df in alone for r in rows(df)), key=str)


def test_column_profile_counts(spark):
    prof = {r.column_name: r for r in delivery.export_column_profile(_export_like(spark)).collect()}
    assert len(prof) == 44
    c = prof["chiefcomp"]
    assert (c.null_count, c.blank_count, c.distinct_count) == (1, 1, len(ODD_VALUES) - 1)
    assert prof["hospcode"].distinct_count == 2
    assert c.max_length == max(len(v) for v in ODD_VALUES if v)


def test_a_merge_adds_only_to_the_folders_it_touches(spark, tmp_path):
    # Made-up typed rows: visit number, facility, day of the run, complaint.
    def rows(*some):
        made = [(vn, h, dt.datetime(2025, 8, day), cc) for vn, h, day, cc in some]
        df = spark.createDataFrame(made, "hdc_date string, hospcode string, export_stamp timestamp_ntz, chiefcomp string")
        return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TYPED_EXPORT_SCHEMA))

    folder = tmp_path / "table"
    merge = lambda *some: delivery.upsert(spark, str(folder), rows(*some))
    now = lambda: {(r.hdc_date, r.hospcode): r.chiefcomp for r in delivery.consolidated_table(spark, str(folder)).collect()}
    stored = lambda: {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}
    merge(("680701a", "07801", 5, "old"), ("680801a", "07801", 5, "old"), ("680701a", "07802", 5, "old"), ("680701b", None, 5, "x"))
    files = stored()
    newer = [("680701a", "07801", 6, None), ("680701c", "07801", 6, "new"), ("680801a", "07801", 4, "late")]
    merge(*newer)
    want = {("680701a", "07801"): None, ("680701c", "07801"): "new", ("680801a", "07801"): "old", ("680701a", "07802"): "old", ("680701b", None): "x"}
    assert now() == want
    assert files.items() <= stored().items()
    assert {"/".join(p.parts[-3:-1]) for p in stored().keys() - files.keys()} == {"_facility=07801/_month=6807", "_facility=07801/_month=6808"}
    # Made-up remains of a merge that was stopped: some rows are stored, others are not yet in place.
    merge(newer[0])
    unfinished = folder / "_temporary" / "0" / "_temporary" / "attempt_0"
    unfinished.mkdir(parents=True)
    (unfinished / "part-00000.parquet").write_bytes(b"half")
    assert now() == want
    merge(*newer)
    assert now() == want
    merge(("680701c", "07801", 6, "corrected"))
    assert now() == want | {("680701c", "07801"): "corrected"}


def test_a_merge_moves_no_rows_between_tasks(spark, tmp_path):
    df = spark.range(100).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in TYPED_EXPORT_SCHEMA)).withColumn("hdc_date", F.lit("680701a"))
    spark.sparkContext.setJobGroup("merge", "one merge")
    delivery.upsert(spark, str(tmp_path / "table"), df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    assert [len(status.getJobInfo(job).stageIds) for job in status.getJobIdsForGroup("merge")] == [1]
