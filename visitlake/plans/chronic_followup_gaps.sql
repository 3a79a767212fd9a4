-- Diabetic or hypertensive patients whose last visit is 90 or more days before 2025-10-31.
WITH c AS (
  SELECT v.hn,
         max(CASE WHEN substr(upper(rtrim(d.icd10, ' ')), 1, 3) BETWEEN 'E10' AND 'E14' THEN 1 ELSE 0 END) AS dm,
         max(CASE WHEN substr(upper(rtrim(d.icd10, ' ')), 1, 3) BETWEEN 'I10' AND 'I15' THEN 1 ELSE 0 END) AS htn
  FROM diagnoses d JOIN visits v ON d.vn = v.vn WHERE v.hn IS NOT NULL GROUP BY v.hn
), l AS (SELECT hn, max(vstdate) AS last_visit FROM visits WHERE hn IS NOT NULL GROUP BY hn)
SELECT c.hn, CASE WHEN dm = 1 AND htn = 1 THEN 'both' WHEN dm = 1 THEN 'dm' ELSE 'htn' END AS condition,
       l.last_visit, CAST(DATE '2025-10-31' - l.last_visit AS INTEGER) AS gap_days
FROM c JOIN l ON c.hn = l.hn
WHERE (dm = 1 OR htn = 1) AND DATE '2025-10-31' - l.last_visit >= 90
