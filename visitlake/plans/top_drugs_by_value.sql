-- Per month, the twenty drugs with the highest billed amount.
WITH b AS (
  SELECT strftime(c.vstdate, '%Y-%m') AS month, c.icode, d.name AS drug_name, sum(c.sum_price) AS billed
  FROM charges c JOIN drugs d ON c.icode = d.icode GROUP BY 1, 2, 3 HAVING sum(c.sum_price) IS NOT NULL
)
SELECT month, CAST(rank AS INTEGER) AS rank, icode, drug_name, CAST(billed AS DECIMAL(38,3)) AS billed FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY billed DESC, icode ASC) AS rank FROM b)
WHERE rank <= 20
