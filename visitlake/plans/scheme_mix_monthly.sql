-- Per month and standard insurance code: visits, patients and share of the month.
WITH g AS (
  SELECT strftime(v.vstdate, '%Y-%m') AS month, s.pttype_std_code AS instype,
         count(*) AS visits, count(DISTINCT v.hn) AS patients
  FROM visits v LEFT JOIN schemes s ON v.pttype = s.pttype GROUP BY 1, 2
)
SELECT month, instype, CAST(visits AS BIGINT) AS visits, CAST(patients AS BIGINT) AS patients,
       CAST(visits AS DOUBLE) / sum(visits) OVER (PARTITION BY month) AS share
FROM g
