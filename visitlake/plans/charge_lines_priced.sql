-- Every charge line of the window with its drug match and login provider.
WITH lg AS (
  SELECT lower(login) AS login_key, min(code) AS code
  FROM (SELECT code, unnest(logins) AS login FROM providers) WHERE login IS NOT NULL GROUP BY 1
)
SELECT c.vn, c.vstdate, c.icode, c.qty, c.cost, c.sum_price, c.doctor, c.staff,
       CAST(CASE WHEN dr.icode IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_drug,
       dr.name AS drug_name,
       CAST(c.qty * c.cost AS DECIMAL(38,3)) AS line_cost,
       CAST(c.qty * dr.unitcost AS DECIMAL(38,3)) AS catalog_cost,
       CAST(c.qty * dr.unitprice AS DECIMAL(38,3)) AS catalog_price,
       lg.code AS login_provider
FROM charges c
LEFT JOIN drugs dr ON c.icode = dr.icode
LEFT JOIN lg ON lower(c.staff) = lg.login_key
WHERE c.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
