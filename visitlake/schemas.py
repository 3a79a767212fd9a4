"""Declared schemas of the clinic source tables and of the visit export.

Every source is read with its declared schema, never by inference, so a file
whose column types drift fails at read time instead of producing silently
different text in the export. Codes and identifiers are strings because their
leading zeros matter; money is ``decimal(15,3)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(15, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "facility": _struct(("hospitalcode", _S)),
    "visits": _struct(
        ("vn", _S), ("hn", _S), ("vstdate", _D), ("vsttime", _S), ("pttype", _S),
        ("pttypeno", _S), ("hospmain", _S), ("hospsub", _S), ("seq_id", _L), ("cc", _S),
    ),
    "persons": _struct(
        ("person_id", _L), ("patient_hn", _S), ("cid", _S), ("pname", _S), ("fname", _S),
        ("lname", _S), ("sex", _S), ("nationality", _S), ("citizenship", _S), ("birthday", _D),
    ),
    "diagnoses": _struct(
        ("vn", _S), ("hn", _S), ("vstdate", _D), ("diagtype", _S), ("icd10", _S), ("doctor", _S),
    ),
    "charges": _struct(
        ("vn", _S), ("hn", _S), ("vstdate", _D), ("icode", _S), ("qty", _I), ("cost", MONEY),
        ("sum_price", MONEY), ("doctor", _S), ("staff", _S), ("last_update", _TS),
    ),
    "dental_events": _struct(("vn", _S), ("vstdate", _D), ("doctor", _S), ("tmcode", _S)),
    "operations": _struct(
        ("vn", _S), ("begin_date_time", _TS), ("doctor", _S), ("icd9", _S),
        ("er_oper_code", _L), ("er_oper_code_area_id", _L),
    ),
    "providers": T.StructType([
        T.StructField("code", _S, True),
        T.StructField("fname", _S, True),
        T.StructField("lname", _S, True),
        T.StructField("provider_type_code", _S, True),
        T.StructField("provider_type_name", _S, True),
        T.StructField("logins", T.ArrayType(_S, True), True),
    ]),
    "drugs": _struct(
        ("icode", _S), ("name", _S), ("units", _S), ("unitcost", MONEY), ("unitprice", MONEY),
    ),
    "schemes": _struct(("pttype", _S), ("name", _S), ("nhso_code", _S), ("pttype_std_code", _S)),
    "dental_codes": _struct(
        ("code", _S), ("name", _S), ("icd10tm_operation_code", _S), ("icd9cm", _S), ("treatment", _S),
    ),
    "operation_codes": _struct(("er_oper_code", _L), ("name", _S), ("icd9cm", _S), ("icd10tm", _S)),
    "operation_areas": _struct(("er_oper_code_area_id", _L), ("name", _S), ("icd10tm_operation_code", _S)),
}

# Tables that grow with the data set; everything else is a fixed-size catalogue.
GROWING_TABLES = ("visits", "persons", "diagnoses", "charges", "dental_events", "operations")
CATALOGUE_TABLES = ("providers", "drugs", "schemes", "dental_codes", "operation_codes", "operation_areas")

# The 44 columns of the monitoring export, in delivery order. All are text.
# Several names do not describe their content (hdc_date holds the visit number,
# patient_fname the engine version, patient_lname the export definition stamp);
# they are kept because downstream systems read them by name.
EXPORT_COLUMNS: tuple[str, ...] = (
    "hdc_date", "export_stamp", "start_date", "stop_date", "hospcode", "seq", "date_serv",
    "pid", "hn", "cid", "patient_pname", "patient_fname", "patient_lname", "sex", "nation",
    "race", "instype", "insid", "main", "hsub", "chiefcomp", "cost", "price", "pay_price",
    "actualpay", "count_diag_use", "list_diag_code", "pdx", "list_diagnosis_provider",
    "provider_id", "providertype", "provider_fname", "provider_lname", "count_procedure_use",
    "list_procedure_code", "list_procedure_provider", "count_drug_use", "list_drug_name",
    "list_drug_provider", "has_dent", "list_dent_code", "list_dent_name", "doctor_dm",
    "import_datetimestamp",
)

EXPORT_SCHEMA = T.StructType([T.StructField(c, _S, True) for c in EXPORT_COLUMNS])

# Types restored when deliveries are gathered back into one typed table.
_MONEY_OUT = T.DecimalType(38, 2)
TYPED_EXPORT_TYPES: dict[str, T.DataType] = {
    "export_stamp": _TS, "import_datetimestamp": _TS,
    "start_date": _D, "stop_date": _D, "date_serv": _D,
    "seq": _L, "count_diag_use": _L, "count_procedure_use": _L, "count_drug_use": _L,
    "cost": _MONEY_OUT, "price": _MONEY_OUT, "pay_price": _MONEY_OUT, "actualpay": _MONEY_OUT,
    "doctor_dm": _I, "has_dent": _I,
}
TYPED_EXPORT_SCHEMA = T.StructType([T.StructField(c, TYPED_EXPORT_TYPES.get(c, _S), True) for c in EXPORT_COLUMNS])
