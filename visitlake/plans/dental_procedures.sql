-- Dental treatments of the window with a known treatment code.
SELECT e.vn, e.vstdate, e.doctor,
       upper(rtrim(coalesce(k.icd10tm_operation_code, k.icd9cm), ' ')) AS procedure_code,
       CAST(CASE WHEN upper(rtrim(k.treatment, ' ')) = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS dent_treatment,
       'dental' AS source
FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code
WHERE e.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
