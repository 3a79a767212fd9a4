-- Per visit with diagnoses in the window: physician-recorded diabetes on one row.
WITH d AS (
  SELECT d.vn,
         substr(upper(rtrim(d.icd10, ' ')), 1, 3) BETWEEN 'E10' AND 'E14'
           AND starts_with(p.provider_type_code, '01') AS hit
  FROM diagnoses d LEFT JOIN providers p ON d.doctor = p.code
  WHERE d.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND d.vn IS NOT NULL
)
SELECT vn,
       CAST(max(CASE WHEN coalesce(hit, false) THEN 1 ELSE 0 END) AS INTEGER) AS doctor_dm,
       CAST(count(*) FILTER (WHERE coalesce(hit, false)) AS BIGINT) AS dm_rows
FROM d GROUP BY vn
