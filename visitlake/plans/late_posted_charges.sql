-- Per visit month: charge lines posted after the visit day or updated a week late.
SELECT strftime(v.vstdate, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE c.vstdate > v.vstdate) AS BIGINT) AS posted_after_visit,
       CAST(coalesce(sum(c.sum_price) FILTER (WHERE c.vstdate > v.vstdate), 0) AS DECIMAL(38,3)) AS amount_after_visit,
       CAST(count(*) FILTER (WHERE c.last_update >= CAST(c.vstdate AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT) AS updated_late
FROM charges c JOIN visits v ON c.vn = v.vn
GROUP BY 1
