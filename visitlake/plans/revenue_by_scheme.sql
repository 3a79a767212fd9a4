-- Per visit month and raw insurance code: visits, billed amount and cost.
WITH c AS (SELECT vn, sum(sum_price) AS billed, sum(qty * cost) AS cost FROM charges WHERE vn IS NOT NULL GROUP BY vn)
SELECT strftime(v.vstdate, '%Y-%m') AS month, v.pttype, CAST(count(*) AS BIGINT) AS visits,
       CAST(coalesce(sum(c.billed), 0) AS DECIMAL(38,3)) AS billed,
       CAST(coalesce(sum(c.cost), 0) AS DECIMAL(38,3)) AS cost_total
FROM visits v LEFT JOIN c ON v.vn = c.vn
GROUP BY 1, 2
