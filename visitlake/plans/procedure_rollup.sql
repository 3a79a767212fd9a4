-- Per-visit procedure codes and providers across both sources of the window.
WITH lines AS (
  SELECT e.vn, e.doctor,
         upper(rtrim(coalesce(k.icd10tm_operation_code, k.icd9cm), ' ')) AS procedure_code,
         CASE WHEN upper(rtrim(k.treatment, ' ')) = 'Y' THEN 1 ELSE 0 END AS dent_treatment,
         'dental' AS source
  FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code
  WHERE e.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT o.vn, o.doctor,
         upper(rtrim(coalesce(nullif(c.icd9cm, ''), nullif(o.icd9, ''), nullif(c.icd10tm, ''),
                              nullif(a.icd10tm_operation_code, '')), ' ')),
         0, 'eroper'
  FROM operations o
  LEFT JOIN operation_codes c ON o.er_oper_code = c.er_oper_code
  LEFT JOIN operation_areas a ON o.er_oper_code_area_id = a.er_oper_code_area_id
  WHERE CAST(o.begin_date_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
), lp AS (
  SELECT l.*, '[' || p.code || ']' || p.fname AS name_label,
         '[' || p.provider_type_code || ']' || p.provider_type_name AS type_label
  FROM lines l LEFT JOIN providers p ON l.doctor = p.code
  WHERE l.procedure_code IS NOT NULL AND l.vn IS NOT NULL
)
SELECT vn,
       CAST(count(DISTINCT procedure_code) AS BIGINT) AS count_procedure,
       string_agg(DISTINCT procedure_code, ',' ORDER BY procedure_code) AS list_procedure,
       string_agg(DISTINCT name_label, ',' ORDER BY name_label) AS list_procedure_provider,
       string_agg(DISTINCT type_label, ',' ORDER BY type_label) AS list_procedure_provider_type,
       CAST(max(CASE WHEN source = 'dental' THEN 1 ELSE 0 END) AS INTEGER) AS check_procedure_dental,
       CAST(max(dent_treatment) AS INTEGER) AS check_dent_treatment
FROM lp GROUP BY vn
