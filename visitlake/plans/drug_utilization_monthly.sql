-- Per month and drug: lines, visits, quantity, catalogue value and billed amount.
SELECT strftime(c.vstdate, '%Y-%m') AS month, c.icode,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT c.vn) AS BIGINT) AS visits,
       CAST(sum(c.qty) AS BIGINT) AS total_qty,
       CAST(sum(c.qty * d.unitprice) AS DECIMAL(38,3)) AS catalog_value,
       CAST(sum(c.sum_price) AS DECIMAL(38,3)) AS billed
FROM charges c JOIN drugs d ON c.icode = d.icode
GROUP BY 1, 2
