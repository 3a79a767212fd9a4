-- The hundred patients billed most for their visits in the window.
WITH c AS (SELECT vn, sum(sum_price) AS billed FROM charges WHERE vn IS NOT NULL GROUP BY vn),
p AS (
  SELECT v.hn, count(*) AS visits, sum(c.billed) AS billed
  FROM visits v LEFT JOIN c ON v.vn = c.vn
  WHERE v.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND v.hn IS NOT NULL
  GROUP BY v.hn HAVING sum(c.billed) IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, hn, CAST(visits AS BIGINT) AS visits, CAST(billed AS DECIMAL(38,3)) AS billed
FROM (SELECT *, row_number() OVER (ORDER BY billed DESC, hn ASC) AS rank FROM p) WHERE rank <= 100
