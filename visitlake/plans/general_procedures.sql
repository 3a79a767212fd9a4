-- General procedures whose day of begin_date_time lies in the window.
SELECT o.vn, CAST(o.begin_date_time AS DATE) AS vstdate, o.doctor,
       upper(rtrim(coalesce(nullif(c.icd9cm, ''), nullif(o.icd9, ''), nullif(c.icd10tm, ''),
                            nullif(a.icd10tm_operation_code, '')), ' ')) AS procedure_code,
       CAST(0 AS INTEGER) AS dent_treatment,
       'eroper' AS source
FROM operations o
LEFT JOIN operation_codes c ON o.er_oper_code = c.er_oper_code
LEFT JOIN operation_areas a ON o.er_oper_code_area_id = a.er_oper_code_area_id
WHERE CAST(o.begin_date_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
