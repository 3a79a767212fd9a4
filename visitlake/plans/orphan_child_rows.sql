-- Child rows whose visit number is NULL or unknown, per table and visit number.
WITH c AS (
  SELECT 'diagnoses' AS child_table, vn, vstdate AS day FROM diagnoses
  UNION ALL SELECT 'charges', vn, vstdate FROM charges
  UNION ALL SELECT 'dental_events', vn, vstdate FROM dental_events
  UNION ALL SELECT 'operations', vn, CAST(begin_date_time AS DATE) FROM operations
)
SELECT child_table, vn, CAST(count(*) AS BIGINT) AS orphan_rows, min(day) AS first_day
FROM c WHERE vn IS NULL OR vn NOT IN (SELECT vn FROM visits WHERE vn IS NOT NULL)
GROUP BY child_table, vn
