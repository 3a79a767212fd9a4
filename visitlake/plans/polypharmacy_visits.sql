-- Visits with five or more distinct drugs charged.
SELECT c.vn, v.hn, CAST(count(DISTINCT c.icode) AS BIGINT) AS drugs, CAST(count(*) AS BIGINT) AS lines
FROM charges c JOIN drugs d ON c.icode = d.icode JOIN visits v ON c.vn = v.vn
GROUP BY c.vn, v.hn HAVING count(DISTINCT c.icode) >= 5
