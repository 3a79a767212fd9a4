-- Per normalized code: rows, visits, patients and principal visits.
WITH d AS (
  SELECT upper(rtrim(icd10, ' ')) AS code, vn,
         coalesce(regexp_full_match(trim(diagtype, ' '), '0*1'), false) AS principal
  FROM diagnoses WHERE vn IS NOT NULL AND icd10 IS NOT NULL
)
SELECT d.code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT d.vn) AS BIGINT) AS visits,
       CAST(count(DISTINCT v.hn) AS BIGINT) AS patients,
       CAST(count(DISTINCT d.vn) FILTER (WHERE principal) AS BIGINT) AS principal_visits
FROM d LEFT JOIN visits v ON d.vn = v.vn
GROUP BY d.code
