-- Per month, the ten principal codes seen on the most visits.
WITH d AS (
  SELECT strftime(vstdate, '%Y-%m') AS month, upper(rtrim(icd10, ' ')) AS code, vn
  FROM diagnoses
  WHERE vn IS NOT NULL AND icd10 IS NOT NULL AND coalesce(regexp_full_match(trim(diagtype, ' '), '0*1'), false)
), c AS (SELECT month, code, count(DISTINCT vn) AS visits FROM d GROUP BY month, code)
SELECT month, CAST(rank AS INTEGER) AS rank, code, CAST(visits AS BIGINT) AS visits FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY visits DESC, code ASC) AS rank FROM c)
WHERE rank <= 10
