-- Charge lines identical in every column, with more than one copy.
SELECT vn, hn, vstdate, icode, qty, cost, sum_price, doctor, staff, last_update,
       CAST(count(*) AS BIGINT) AS copies,
       CAST((count(*) - 1) * sum_price AS DECIMAL(38,3)) AS excess_amount
FROM charges
GROUP BY vn, hn, vstdate, icode, qty, cost, sum_price, doctor, staff, last_update
HAVING count(*) > 1
