-- Per-visit charge totals for the window, truncated toward zero to two decimals.
WITH c AS (
  SELECT c.vn, c.icode, c.qty * c.cost AS line_cost, c.sum_price,
         dr.icode IS NOT NULL AS is_drug, c.qty * dr.unitcost AS ucost, c.qty * dr.unitprice AS uprice
  FROM charges c LEFT JOIN drugs dr ON c.icode = dr.icode
  WHERE c.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND c.vn IS NOT NULL
)
SELECT vn,
       CAST(trunc(sum(line_cost), 2) AS DECIMAL(38,2)) AS cost,
       CAST(trunc(sum(sum_price), 2) AS DECIMAL(38,2)) AS price,
       CAST(trunc(sum(CASE WHEN is_drug THEN ucost ELSE 0 END), 2) AS DECIMAL(38,2)) AS actualpay,
       CAST(trunc(sum(CASE WHEN is_drug THEN uprice ELSE 0 END), 2) AS DECIMAL(38,2)) AS pay_price,
       CAST(count(DISTINCT icode) AS BIGINT) AS count_all,
       CAST(count(DISTINCT CASE WHEN is_drug THEN icode END) AS BIGINT) AS count_drug
FROM c GROUP BY vn
