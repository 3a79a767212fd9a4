-- Rows of the statutory diagnosis, drug and procedure files of the window.
WITH h AS (
  SELECT vn, seq_id, vstdate, (SELECT min(person_id) FROM persons p WHERE p.patient_hn = v.hn) AS person_id
  FROM visits v
  WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND seq_id IS NOT NULL AND cc IS NOT NULL
    AND hn IN (SELECT patient_hn FROM persons)
), lg AS (
  SELECT lower(login) AS login_key, min(code) AS code FROM (SELECT code, unnest(logins) AS login FROM providers) GROUP BY 1
), lines AS (
  SELECT 'diagnosis_opd' AS file, vn, icd10 AS code, CAST(coalesce(regexp_full_match(trim(diagtype, ' '), '0*1'), false) AS INTEGER) AS principal,
         NULL AS amount, NULL AS price, doctor AS provider
  FROM diagnoses WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT 'drug_opd', vn, icode, NULL, qty, sum_price, coalesce(doctor, lg.code)
  FROM charges SEMI JOIN drugs USING (icode) LEFT JOIN lg ON lower(staff) = login_key
  WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT 'procedure_opd', vn, coalesce(k.icd10tm_operation_code, k.icd9cm), NULL, NULL, NULL, doctor
  FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT 'procedure_opd', vn, coalesce(nullif(c.icd9cm, ''), nullif(o.icd9, ''), nullif(c.icd10tm, ''), nullif(a.icd10tm_operation_code, '')),
         NULL, NULL, NULL, doctor
  FROM operations o LEFT JOIN operation_codes c USING (er_oper_code) LEFT JOIN operation_areas a USING (er_oper_code_area_id)
  WHERE CAST(o.begin_date_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
)
SELECT file, '07801' AS hospcode, vn AS hdc_date, CAST(seq_id AS VARCHAR) AS seq, lpad(CAST(person_id AS VARCHAR), 9, '0') AS pid,
       vstdate AS date_serv, upper(rtrim(code, ' ')) AS code, max(principal) AS principal, CAST(sum(amount) AS BIGINT) AS amount,
       sum(price) AS price, min(provider) AS provider
FROM lines JOIN h USING (vn) WHERE rtrim(code, ' ') <> '' GROUP BY ALL
