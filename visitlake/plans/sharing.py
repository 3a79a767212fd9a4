"""Data that leaves the clinic: statutory service files, and a release for research."""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.codes import is_principal, normalize_code
from visitlake.functions.dates import in_window, month_key
from visitlake.functions.lists import collect_values, join_list, sorted_values
from visitlake.functions.money import AMOUNT
from visitlake.params import RunParams
from visitlake.plans.charges import drug_catalogue, window_charges
from visitlake.plans.export import visit_header
from visitlake.plans.illness import disease_category
from visitlake.plans.procedures import procedure_lines
from visitlake.operators.lookups import login_dimension
from visitlake.sources.state import checkpoint_root
from visitlake.sources.tables import Sources


def service_lines(t: Sources, p: RunParams) -> dict[str, DataFrame]:
    """The window's lines of each statutory file: ``vn``, ``code``, ``provider``, and what the file reports beside them."""
    diagnoses = t.diagnoses.where(in_window("vstdate", p.start, p.end)).select(
        "vn", F.col("icd10").alias("code"), F.col("doctor").alias("provider"), is_principal("diagtype").cast("int").alias("principal"))
    drugs = window_charges(t, p).join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "left_semi")
    drugs = drugs.join(login_dimension(t), F.lower("staff") == F.col("login_key"), "left").select(
        "vn", F.col("icode").alias("code"), F.coalesce("doctor", "login_provider").alias("provider"), F.col("qty").alias("amount"), F.col("sum_price").alias("price"))
    procedures = procedure_lines(t, p).select("vn", F.col("procedure_code").alias("code"), F.col("doctor").alias("provider"))
    return {"diagnosis_opd": diagnoses, "drug_opd": drugs, "procedure_opd": procedures}


def standard_service_files(t: Sources, p: RunParams, path: str) -> DataFrame:
    """Write one file of diagnoses, one of drugs and one of procedures under ``path``, and return their rows together.

    Each has a row per exported visit and code. Lines without a code go to ``path/uncoded``, by file. Amounts and prices
    add up repeated lines; the provider is the least of the lines.
    """
    spark = t.spark
    checkpoint_root(spark)
    visits = visit_header(t, p).select("hospcode", "hdc_date", "seq", "pid", F.col("date_serv").cast("date").alias("date_serv")).checkpoint()
    empty = {"principal": "int", "amount": "long", "price": AMOUNT}
    written = []
    for file, lines in service_lines(t, p).items():
        lines = lines.withColumns({c: F.lit(None).cast(kind) for c, kind in empty.items() if c not in lines.columns})
        lines = visits.join(lines.where(F.col("vn").isNotNull()), F.col("hdc_date") == F.col("vn")).drop("vn").withColumn("code", normalize_code("code"))
        coded = F.coalesce(F.col("code") != "", F.lit(False))
        lines.where(~coded).write.mode("overwrite").parquet(f"{path}/uncoded/file={file}")
        rows = lines.where(coded).groupBy(*visits.columns, "code").agg(
            F.max("principal").alias("principal"), F.sum("amount").alias("amount"), F.sum("price").cast(AMOUNT).alias("price"), F.min("provider").alias("provider"))
        rows.write.mode("overwrite").parquet(f"{path}/{file}")
        written.append(spark.read.schema(rows.schema).parquet(f"{path}/{file}").select(
            F.lit(file).alias("file"), "hospcode", "hdc_date", "seq", "pid", "date_serv", "code", "principal", "amount", "price", "provider"))
    return written[0].unionByName(written[1]).unionByName(written[2])


def birth_ranges(least: int):
    """Cuts the birth years of one sex into the narrowest ranges with ``least`` patients each; fewer patients give none."""
    def cut(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("born", ignore_index=True)
        ranges, start, held = [], 0, 0
        for i, n in enumerate(years["patients"]):
            held += n
            if held >= least:
                ranges.append([start, i])
                start, held = i + 1, 0
        if ranges and held:  # too few are left for a range of their own
            ranges[-1][1] = len(years) - 1
        born = years["born"]
        rows = [(years["sex"][0], born[k], born[a], born[b]) for a, b in ranges for k in range(a, b + 1)]
        return pd.DataFrame(rows, columns=["_sex", "_born", "born_from", "born_to"])

    return cut


def research_release(t: Sources, secret: str | None = None, least: int = 10) -> DataFrame:
    """Visits with their disease categories, from which sex and birth year never single out fewer than ``least`` patients.

    Patients have codes that can't be worked out from the tables without ``secret``. By default that is drawn anew and
    kept nowhere, so that two releases can't be linked. Patients without birthday or sex are left out, and so are those
    of a sex with fewer than ``least``.
    """
    key = F.lit(secret or secrets.token_hex(32))
    persons = t.persons.where(F.col("patient_hn").isNotNull()).groupBy(F.col("patient_hn").alias("_hn")).agg(
        F.min_by(F.struct("sex", "birthday"), "person_id").alias("p")).select("_hn", "p.sex", F.year("p.birthday").alias("born")).where("sex IS NOT NULL AND born IS NOT NULL")
    patients = persons.join(t.visits, F.col("_hn") == F.col("hn"), "left_semi")
    ranges = patients.groupBy("sex", "born").agg(F.count(F.lit(1)).alias("patients")).groupBy("sex").applyInPandas(
        birth_ranges(least), "_sex string, _born int, born_from int, born_to int")
    grouped = patients.join(F.broadcast(ranges), (F.col("sex") == F.col("_sex")) & (F.col("born") == F.col("_born")))  # one row per sex and year
    category = disease_category()
    found = t.diagnoses.where(F.col("vn").isNotNull() & category.isNotNull()).groupBy(F.col("vn").alias("_vn")).agg(collect_values(category).alias("found"))
    visits = t.visits.join(grouped, F.col("hn") == F.col("_hn")).join(found, F.col("vn") == F.col("_vn"), "left")
    code = F.sha2(F.concat(key, F.sha2(F.concat(key, F.col("hn")), 256)), 256)
    return visits.select(code.alias("patient_code"), month_key("vstdate").alias("visit_month"), "sex", "born_from", "born_to",
                         join_list(sorted_values(F.col("found"))).alias("categories"))
