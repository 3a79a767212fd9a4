-- Per month and ICD-10 chapter letter: diagnosis rows and visits.
WITH d AS (SELECT vstdate, vn, upper(rtrim(icd10, ' ')) AS code FROM diagnoses WHERE vn IS NOT NULL AND icd10 IS NOT NULL)
SELECT strftime(vstdate, '%Y-%m') AS month, substr(code, 1, 1) AS chapter,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT vn) AS BIGINT) AS visits
FROM d WHERE code <> '' GROUP BY 1, 2
