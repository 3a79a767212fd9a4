-- Per visit of the window, child rows dated outside the window.
WITH c AS (
  SELECT vn, 1 AS d, 0 AS c, 0 AS e, 0 AS o FROM diagnoses WHERE vstdate NOT BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL SELECT vn, 0, 1, 0, 0 FROM charges WHERE vstdate NOT BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL SELECT vn, 0, 0, 1, 0 FROM dental_events WHERE vstdate NOT BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL SELECT vn, 0, 0, 0, 1 FROM operations WHERE CAST(begin_date_time AS DATE) NOT BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
)
SELECT c.vn, CAST(sum(d) AS BIGINT) AS diagnoses_out, CAST(sum(c.c) AS BIGINT) AS charges_out,
       CAST(sum(e) AS BIGINT) AS dental_out, CAST(sum(o) AS BIGINT) AS operations_out
FROM c JOIN visits v ON c.vn = v.vn
WHERE v.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
GROUP BY c.vn
