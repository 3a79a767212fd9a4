"""A single hand-worked outpatient visit, as source frames.

All values are invented for the tests; the national id and card number are
made up and belong to no one.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from visitlake.params import RunParams
from visitlake.schemas import SOURCE_SCHEMAS
from visitlake.sources.tables import Sources

D = dt.date(2025, 7, 10)
ID = "0000000000001"
TS = dt.datetime(2025, 7, 10, 9, 30, 0)

PARAMS = RunParams(start=dt.date(2025, 7, 1), end=dt.date(2025, 7, 31),
                   run_time=dt.datetime(2025, 8, 1, 9, 0, 0), hospcode="00001",
                   engine_version="test", definition_version="v1")


def base_rows() -> dict[str, list[tuple]]:
    return {
        "visits": [("V1", ID, D, "09:00:00", "10", "0-0000-00000-00-1", "11111", "22222", 7, " fever\r\ncough\n")],
        "persons": [(42, ID, ID, "Mx", "A", "B", "1", "99", "48", dt.date(1980, 1, 1))],
        "schemes": [("10", "Basic", "B", "0100")],
        "providers": [("D1", "Ann", "X", "01", "Physician", []), ("D2", "Bo", "Y", "03", "Nurse", ["u2"])],
        "diagnoses": [("V1", ID, D, "1", "E119", "D1"), ("V1", ID, D, "2", "I10", "D2"), ("V1", ID, D, "4", "E119", "D2")],
        "drugs": [("M1", "Metformin", "tab", Decimal("0.333"), Decimal("1.500"))],
        "charges": [("V1", ID, D, "M1", 3, Decimal("0.333"), Decimal("4.500"), "D1", "u2", TS),
                    ("V1", ID, D, "S1", 1, Decimal("10.000"), Decimal("50.009"), "D1", "u2", TS)],
        "dental_events": [("V1", D, "D2", "T1")],
        "dental_codes": [("T1", "scaling", "2330010", "2309", "Y")],
        "operations": [("V1", dt.datetime(2025, 7, 10, 10, 0, 0), "D1", "9357", 1, None)],
        "operation_codes": [(1, "dressing", "", "9990001")],
        "operation_areas": [],
    }


def sources(spark, rows: dict[str, list[tuple]] | None = None) -> Sources:
    rows = rows or base_rows()
    frames = {name: spark.createDataFrame(data, SOURCE_SCHEMAS[name]) for name, data in rows.items()}
    return Sources.of(spark, **frames)


EXPECTED_EXPORT = {
    "hdc_date": "V1", "export_stamp": "2025-08-01 09:00:00", "start_date": "2025-07-01",
    "stop_date": "2025-07-31", "hospcode": "00001", "seq": "7", "date_serv": "2025-07-10",
    "pid": "000000042", "hn": "xxx", "cid": "xxx", "patient_pname": "Mx", "patient_fname": "test",
    "patient_lname": "v1", "sex": "1", "nation": "099", "race": "048", "instype": "0100",
    "insid": "Basic|xxx", "main": "11111", "hsub": "22222", "chiefcomp": "fever cough",
    "cost": "10.99", "price": "54.50", "pay_price": "4.50", "actualpay": "0.99",
    "count_diag_use": "2", "list_diag_code": "E119,I10", "pdx": "E119",
    "list_diagnosis_provider": "[01]Physician-[D1]Ann", "provider_id": "D1,D2",
    "providertype": "[01]Physician,[03]Nurse", "provider_fname": "[D1]Ann,[D2]Bo",
    "provider_lname": "xxx", "count_procedure_use": "2", "list_procedure_code": "2330010,9357",
    "list_procedure_provider": "[D1]Ann,[D2]Bo", "count_drug_use": "1",
    "list_drug_name": "metformin|qty=3|sum_price=4.500", "list_drug_provider": "[D2]Bo",
    "has_dent": "0", "list_dent_code": "0", "list_dent_name": "0", "doctor_dm": "1",
    "import_datetimestamp": "2025-08-01 09:00:00",
}
