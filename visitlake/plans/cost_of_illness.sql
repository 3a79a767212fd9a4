WITH d AS (
  SELECT v.hn, d.vstdate AS day, min(left(upper(rtrim(d.icd10, ' ')), 3)) AS category
  FROM diagnoses d JOIN visits v USING (vn)
  WHERE regexp_full_match(trim(d.diagtype, ' '), '0*1') AND rtrim(d.icd10, ' ') <> '' GROUP BY ALL),
c AS (SELECT v.hn, c.vstdate AS day, c.sum_price, c.qty * c.cost AS cost FROM charges c LEFT JOIN visits v USING (vn))
SELECT strftime(c.day, '%Y-%m') AS month, d.category, count(*) AS lines, count(DISTINCT c.hn) AS patients,
       sum(c.sum_price) AS billed, sum(c.cost) AS cost
FROM c ASOF LEFT JOIN d ON c.hn = d.hn AND c.day >= d.day
GROUP BY ALL
