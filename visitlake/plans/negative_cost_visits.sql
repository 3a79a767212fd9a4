-- Visits whose charge lines add up to a negative cost.
SELECT c.vn, CAST(sum(c.qty * c.cost) AS DECIMAL(38,3)) AS cost_total,
       CAST(count(*) FILTER (WHERE c.qty < 0) AS BIGINT) AS negative_lines
FROM charges c WHERE c.vn IN (SELECT vn FROM visits)
GROUP BY c.vn HAVING sum(c.qty * c.cost) < 0
