"""Charge lines priced against the drug catalogue, and their per-visit rollups.

Charges is the largest table. It is scanned once per plan, joined to the drug
and login catalogues by broadcast in the scan stage, and aggregated by visit
with a map-side partial aggregate, so each shuffle moves one partial row per
visit and task rather than every charge line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions.dates import in_window
from visitlake.functions.lists import collect_values, distinct_count, join_list, sorted_values
from visitlake.functions.money import AMOUNT, line_amount, truncate_money
from visitlake.operators.lookups import login_dimension
from visitlake.params import RunParams
from visitlake.sources.tables import Sources


def drug_catalogue(t: Sources) -> DataFrame:
    dim = t.drugs.select(
        F.col("icode").alias("drug_icode"),
        F.col("name").alias("drug_name"),
        "unitcost", "unitprice",
    )
    return t.lookup("drugs", dim)


def priced_lines(charges: DataFrame, t: Sources, with_login: bool = True) -> DataFrame:
    """Each charge line with its drug match, line cost, catalogue amounts and,
    optionally, the provider behind its staff login (case-folded match)."""
    c = charges.join(drug_catalogue(t), F.col("icode") == F.col("drug_icode"), "left")
    is_drug = F.col("drug_icode").isNotNull()
    c = c.select(
        *charges.columns,
        is_drug.cast("int").alias("is_drug"),
        "drug_name",
        line_amount("qty", "cost").alias("line_cost"),
        F.when(is_drug, line_amount("qty", "unitcost")).alias("catalog_cost"),
        F.when(is_drug, line_amount("qty", "unitprice")).alias("catalog_price"),
    )
    if with_login:
        c = c.join(login_dimension(t), F.lower(F.col("staff")) == F.col("login_key"), "left").drop("login_key")
    return c


def window_charges(t: Sources, p: RunParams) -> DataFrame:
    return t.charges.where(in_window("vstdate", p.start, p.end))


def charge_lines_priced(t: Sources, p: RunParams) -> DataFrame:
    """Every charge line of the window, repeats and NULL vn kept, with its drug
    match, exact line and catalogue amounts and resolved login provider."""
    c = priced_lines(window_charges(t, p), t)
    return c.select(
        "vn", "vstdate", "icode", "qty", "cost", "sum_price", "doctor", "staff",
        "is_drug", "drug_name", "line_cost", "catalog_cost", "catalog_price", "login_provider",
    )


def drug_entry(name: str = "drug_name") -> F.Column:
    """'name|qty=Q|sum_price=P', lower-cased as a whole; NULL if a part is NULL."""
    return F.lower(F.concat(
        F.col(name), F.lit("|qty="), F.col("qty").cast("string"),
        F.lit("|sum_price="), F.col("sum_price").cast("string"),
    ))


def _charge_measures() -> list[F.Column]:
    is_drug = F.col("is_drug") == 1
    zero = F.lit(0).cast(AMOUNT)
    return [
        F.sum("line_cost").alias("_cost"),
        F.sum("sum_price").alias("_price"),
        F.sum(F.when(is_drug, F.col("catalog_cost")).otherwise(zero)).alias("_actualpay"),
        F.sum(F.when(is_drug, F.col("catalog_price")).otherwise(zero)).alias("_pay_price"),
        collect_values("icode").alias("_items"),
        collect_values("icode", is_drug).alias("_drugs"),
    ]


def _drug_lists() -> list[F.Column]:
    named = F.col("drug_name").isNotNull()
    return [
        collect_values(drug_entry(), named).alias("_list_drug"),
        collect_values("login_name_label", named).alias("_drug_provider"),
        collect_values("login_type_label", named).alias("_drug_provider_type"),
        collect_values(F.coalesce("doctor", "login_provider"), named).alias("_drug_doctor"),
    ]


def _charge_columns() -> list[F.Column]:
    return [
        truncate_money("_cost").alias("cost"),
        truncate_money("_price").alias("price"),
        truncate_money("_actualpay").alias("actualpay"),
        truncate_money("_pay_price").alias("pay_price"),
        distinct_count(F.col("_items")).alias("count_all"),
        distinct_count(F.col("_drugs")).alias("count_drug"),
    ]


def _drug_columns() -> list[F.Column]:
    return [
        join_list(sorted_values(F.col("_list_drug"))).alias("list_drug"),
        join_list(sorted_values(F.col("_drug_provider"))).alias("list_drug_provider"),
        join_list(sorted_values(F.col("_drug_provider_type"))).alias("list_drug_provider_type"),
        join_list(sorted_values(F.col("_drug_doctor"))).alias("list_drug_doctor_code"),
    ]


def visit_charge_lines(t: Sources, p: RunParams, with_login: bool) -> DataFrame:
    c = window_charges(t, p).where(F.col("vn").isNotNull())
    return priced_lines(c, t, with_login=with_login)


def charge_rollup(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit with charges in the window: money totals truncated toward
    zero to two decimals after summing, and distinct item and drug counts.
    Repeated identical lines are summed each time."""
    agg = visit_charge_lines(t, p, with_login=False).groupBy("vn").agg(*_charge_measures())
    return agg.select("vn", *_charge_columns())


def drug_rollup(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit with charges in the window: distinct drug entries and the
    providers behind them, resolved through the line's staff login."""
    agg = visit_charge_lines(t, p, with_login=True).groupBy("vn").agg(*_drug_lists())
    return agg.select("vn", *_drug_columns())


def charge_and_drug_rollup(t: Sources, p: RunParams) -> DataFrame:
    """Both charge rollups from one scan and one aggregate, for the export."""
    agg = visit_charge_lines(t, p, with_login=True).groupBy("vn").agg(*_charge_measures(), *_drug_lists())
    return agg.select("vn", *_charge_columns(), *_drug_columns())


def drug_list_json(t: Sources, p: RunParams) -> DataFrame:
    """One row per visit with drug entries in the window: the entries as a JSON
    array of {name, qty, sum_price} objects, in the order of the drug list.

    Sorting the entry text and carrying the object beside it keeps the JSON in
    exactly the order of ``list_drug``.
    """
    c = visit_charge_lines(t, p, with_login=False).where(F.col("drug_name").isNotNull())
    entry = drug_entry()
    obj = F.struct(
        F.lower("drug_name").alias("name"),
        F.col("qty").alias("qty"),
        F.col("sum_price").cast("string").alias("sum_price"),
    )
    agg = c.groupBy("vn").agg(
        F.collect_set(F.when(entry.isNotNull(), F.struct(entry.alias("k"), obj.alias("o")))).alias("_e")
    )
    return (
        agg.where(F.size("_e") > 0)
        .select("vn", F.to_json(F.sort_array("_e").getField("o")).alias("drug_json"))
    )
