"""Ready-to-run jobs over a data folder of clinic tables.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet``
files and returns a DataFrame, lazy unless the job writes files. Window-bound jobs use the standard
monitoring run (``MONITORING_RUN``: July 2025, facility 07801, pinned run time)
unless other parameters are passed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from visitlake.params import DATA_SPAN, MONITORING_RUN, RunParams
from visitlake.plans import (
    approx, charges, delivery, diagnoses, dispensing, export, illness, models, patients, procedures, quality, registrations, sharing,
    surveillance, utilization,
)
from visitlake.sources.state import shared_folder
from visitlake.sources.tables import Sources
from visitlake.streaming import charges as stream_charges
from visitlake.streaming import diagnoses as stream_diagnoses
from visitlake.streaming import export as stream_export
from visitlake.streaming import surges as stream_surges


def diagnosis_rollup(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return diagnoses.diagnosis_rollup(Sources(spark, root), params)


def diabetes_by_physician(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return diagnoses.diabetes_by_physician(Sources(spark, root), params)


def charge_rollup(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return charges.charge_rollup(Sources(spark, root), params)


def drug_rollup(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return charges.drug_rollup(Sources(spark, root), params)


def charge_lines_priced(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return charges.charge_lines_priced(Sources(spark, root), params)


def drug_list_json(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return charges.drug_list_json(Sources(spark, root), params)


def dental_procedures(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return procedures.dental_procedures(Sources(spark, root), params)


def general_procedures(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return procedures.general_procedures(Sources(spark, root), params)


def procedure_lines(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return procedures.procedure_lines(Sources(spark, root), params)


def procedure_rollup(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return procedures.procedure_rollup(Sources(spark, root), params)


def visit_header(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return export.visit_header(Sources(spark, root), params)


def visit_export(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN, out_dir: str | None = None) -> DataFrame:
    """Write the export, one folder per facility, under ``out_dir`` (default: a
    fresh folder under the shared checkpoint folder) and return it as read back."""
    out = out_dir or shared_folder(spark, "export", fresh=True)
    return delivery.store(export.visit_export(Sources(spark, root), params), out, by="hospcode")


def visit_export_by_month(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN, out_dir: str | None = None) -> DataFrame:
    """Write the export of every month that has visits, one folder per month, and
    return it as read back. The facility's code comes from its configuration table."""
    t = Sources(spark, root)
    rows = export.visit_export_by_month(t, replace(params, hospcode=export.facility_code(t)))
    return delivery.store(rows, out_dir or shared_folder(spark, "months", fresh=True), by="start_date")


def national_id_leaks(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    t = Sources(spark, root)
    return surveillance.national_id_leaks(export.visit_export(t, params), t.persons)


def diagnosis_outbreak_alerts(spark: SparkSession, root: str) -> DataFrame:
    return surveillance.diagnosis_outbreak_alerts(Sources(spark, root))


def identifier_masking(spark: SparkSession, root: str) -> DataFrame:
    return export.identifier_masking(Sources(spark, root))


def complaint_flatten(spark: SparkSession, root: str) -> DataFrame:
    return export.complaint_flatten(Sources(spark, root))


def scheme_lookup(spark: SparkSession, root: str) -> DataFrame:
    return export.scheme_lookup(Sources(spark, root))


def provider_labels(spark: SparkSession, root: str) -> DataFrame:
    return export.provider_labels(Sources(spark, root))


# Data quality -----------------------------------------------------------------

def source_validation(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rule failure counts per table; failing rows go to ``quarantine_dir``
    (default: a fresh folder under the shared checkpoint folder)."""
    return quality.source_validation(
        Sources(spark, root), quarantine_dir or shared_folder(spark, "quarantine", "validation", fresh=True))


def orphan_child_rows(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    return quality.orphan_child_rows(
        Sources(spark, root), quarantine_dir or shared_folder(spark, "quarantine", "orphans", fresh=True))


def out_of_window_children(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return quality.out_of_window_children(Sources(spark, root), params)


def card_number_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.card_number_quality(Sources(spark, root))


def late_posted_charges(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_posted_charges(Sources(spark, root))


def duplicate_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_charge_lines(Sources(spark, root))


def charge_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.charge_price_mismatch(Sources(spark, root))


def negative_cost_visits(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_cost_visits(Sources(spark, root))


# Service and utilization statistics ------------------------------------------

def daily_service_counts(spark: SparkSession, root: str) -> DataFrame:
    return utilization.daily_service_counts(Sources(spark, root))


def monthly_principal_diagnosis_top10(spark: SparkSession, root: str) -> DataFrame:
    return utilization.monthly_principal_diagnosis_top10(Sources(spark, root))


def diagnosis_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    return utilization.diagnosis_code_frequency(Sources(spark, root))


def drug_utilization_monthly(spark: SparkSession, root: str) -> DataFrame:
    return utilization.drug_utilization_monthly(Sources(spark, root))


def top_drugs_by_value(spark: SparkSession, root: str) -> DataFrame:
    return utilization.top_drugs_by_value(Sources(spark, root))


def provider_workload(spark: SparkSession, root: str) -> DataFrame:
    return utilization.provider_workload(Sources(spark, root))


def scheme_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return utilization.scheme_mix_monthly(Sources(spark, root))


def revenue_by_scheme(spark: SparkSession, root: str) -> DataFrame:
    return utilization.revenue_by_scheme(Sources(spark, root))


def dental_treatment_summary(spark: SparkSession, root: str) -> DataFrame:
    return utilization.dental_treatment_summary(Sources(spark, root))


def procedure_code_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return utilization.procedure_code_source_mix(Sources(spark, root))


def polypharmacy_visits(spark: SparkSession, root: str) -> DataFrame:
    return utilization.polypharmacy_visits(Sources(spark, root))


def drug_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return utilization.drug_pair_cooccurrence(Sources(spark, root))


def diagnosis_drug_pairs(spark: SparkSession, root: str) -> DataFrame:
    return utilization.diagnosis_drug_pairs(Sources(spark, root))


def patient_cost_top100(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return utilization.patient_cost_top100(Sources(spark, root), params.start, params.end)


def icd10_chapter_monthly(spark: SparkSession, root: str) -> DataFrame:
    return utilization.icd10_chapter_monthly(Sources(spark, root))


# Patients ---------------------------------------------------------------------

def diabetes_registry(spark: SparkSession, root: str) -> DataFrame:
    return patients.diabetes_registry(Sources(spark, root))


def chronic_followup_gaps(spark: SparkSession, root: str, as_of: dt.date = DATA_SPAN[1]) -> DataFrame:
    return patients.chronic_followup_gaps(Sources(spark, root), as_of)


def revisit_within_7_days(spark: SparkSession, root: str) -> DataFrame:
    return patients.revisit_within_7_days(Sources(spark, root))


def patient_visit_history(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_visit_history(Sources(spark, root))


def patient_episodes(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_episodes(Sources(spark, root))


def patient_scheme_history(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_scheme_history(Sources(spark, root))


def person_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return patients.person_duplicate_clusters(Sources(spark, root))


def cost_of_illness(spark: SparkSession, root: str) -> DataFrame:
    return illness.cost_of_illness(Sources(spark, root))


def disease_progressions(spark: SparkSession, root: str) -> DataFrame:
    return illness.disease_progressions(Sources(spark, root))


def mistyped_national_ids(persons: DataFrame) -> DataFrame:
    return registrations.mistyped_national_ids(persons)


# Dispensing -------------------------------------------------------------------

def drug_regimens(spark: SparkSession, root: str) -> DataFrame:
    return dispensing.drug_regimens(Sources(spark, root))


def overlapping_supplies(spark: SparkSession, root: str) -> DataFrame:
    return dispensing.overlapping_supplies(Sources(spark, root))


def drug_price_shifts(t: Sources) -> DataFrame:
    return dispensing.drug_price_shifts(t)


# Approximate statistics and sampling -------------------------------------------

def visit_cost_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.visit_cost_percentiles(Sources(spark, root))


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_patients_approx(Sources(spark, root))


def patients_any_period(spark: SparkSession, root: str, summaries_dir: str | None = None) -> DataFrame:
    """Store a summary of patients per month under ``summaries_dir`` (default: a fresh
    folder under the shared checkpoint folder) and answer every period from these."""
    t, path = Sources(spark, root), summaries_dir or shared_folder(spark, "patient_summaries", fresh=True)
    registrations.store_patient_summaries(t, path)
    return registrations.patients_any_period(t, path)


def heavy_hitter_items_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_items_approx(Sources(spark, root))


def audit_sample(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return approx.audit_sample(export.visit_header(Sources(spark, root), params))


# Learned jobs -------------------------------------------------------------------

def complaint_chapter_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.complaint_chapter_classifier(Sources(spark, root))


def daily_visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_visit_forecast(Sources(spark, root), dt.date(2025, 10, 1), dt.date(2025, 10, 31))


def drug_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.drug_demand_forecast(Sources(spark, root), dt.date(2025, 10, 1), dt.date(2025, 10, 31))


def charge_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.charge_anomaly_scores(Sources(spark, root))


# Deliveries -------------------------------------------------------------------

def export_to_text_files(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN,
                         out_dir: str | None = None) -> DataFrame:
    """Write the export as text by facility under ``out_dir`` (default: a fresh
    folder under the shared checkpoint folder) and return it as read back."""
    out = out_dir or shared_folder(spark, "deliveries", fresh=True)
    return delivery.export_to_text_files(export.visit_export(Sources(spark, root), params), out)


def export_monthly_backfill(spark: SparkSession, root: str, out_dir: str | None = None,
                            params: RunParams = MONITORING_RUN) -> DataFrame:
    """The export for every month of the data span, one folder per month. Pass
    the same ``out_dir`` again to resume a stopped run."""
    span = params.with_window(*DATA_SPAN)
    out = out_dir or shared_folder(spark, "backfill", fresh=True)
    return delivery.monthly_backfill(Sources(spark, root), span, out)


def review_by_service(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return delivery.review_by_service(export.visit_export(Sources(spark, root), params))


def export_column_profile(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN) -> DataFrame:
    return delivery.export_column_profile(export.visit_export(Sources(spark, root), params))


def consolidate_exports(spark: SparkSession, delivery_dirs: list[str], out_dir: str | None = None) -> DataFrame:
    """Gather delivery folders into one typed table, latest row per visit, written
    by facility under ``out_dir`` (default: a fresh shared folder) and read back."""
    out = out_dir or shared_folder(spark, "gathered", fresh=True)
    return delivery.store(delivery.consolidate(spark, delivery_dirs), out, by="hospcode")


def export_upsert(spark: SparkSession, table_dir: str, delivery_dir: str) -> DataFrame:
    """Merge one delivery folder into the consolidated table at ``table_dir``."""
    new = delivery.restore_types(delivery.read_delivery(spark, delivery_dir))
    return delivery.upsert(spark, table_dir, new)


def export_diff(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """Visits added, removed or changed between two delivery folders."""
    return delivery.export_diff(delivery.read_delivery(spark, old_dir), delivery.read_delivery(spark, new_dir))


def standard_service_files(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN, out_dir: str | None = None) -> DataFrame:
    """Write the statutory diagnosis, drug and procedure files under ``out_dir``
    (default: a fresh folder under the shared checkpoint folder)."""
    return sharing.standard_service_files(Sources(spark, root), params, out_dir or shared_folder(spark, "service_files", fresh=True))


def research_release(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    return sharing.research_release(Sources(spark, root), secret)


# Streams ----------------------------------------------------------------------

def charges_stream_daily_totals(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return stream_charges.charges_stream_daily_totals(spark, root, state_dir)


def late_charge_monitor_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return stream_charges.late_charge_monitor_stream(spark, root, state_dir)


def diagnosis_stream_first_dm(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return stream_diagnoses.diagnosis_stream_first_dm(spark, root, state_dir)


def visit_export_stream(spark: SparkSession, root: str, params: RunParams = MONITORING_RUN,
                        state_dir: str | None = None) -> DataFrame:
    return stream_export.visit_export_stream(spark, root, params, state_dir)


def drug_surge_alerts_live(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return stream_surges.drug_surge_alerts_live(spark, root, state_dir)
