-- Both procedure sources of the window in one table, uncoded rows dropped.
WITH lines AS (
  SELECT e.vn, e.vstdate, e.doctor,
         upper(rtrim(coalesce(k.icd10tm_operation_code, k.icd9cm), ' ')) AS procedure_code,
         CAST(CASE WHEN upper(rtrim(k.treatment, ' ')) = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS dent_treatment,
         'dental' AS source
  FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code
  WHERE e.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT o.vn, CAST(o.begin_date_time AS DATE), o.doctor,
         upper(rtrim(coalesce(nullif(c.icd9cm, ''), nullif(o.icd9, ''), nullif(c.icd10tm, ''),
                              nullif(a.icd10tm_operation_code, '')), ' ')),
         CAST(0 AS INTEGER), 'eroper'
  FROM operations o
  LEFT JOIN operation_codes c ON o.er_oper_code = c.er_oper_code
  LEFT JOIN operation_areas a ON o.er_oper_code_area_id = a.er_oper_code_area_id
  WHERE CAST(o.begin_date_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
)
SELECT * FROM lines WHERE procedure_code IS NOT NULL
