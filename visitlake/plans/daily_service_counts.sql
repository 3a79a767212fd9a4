-- Per visit day: visits, patients, visits with a diagnosis, their charge lines and billed amount.
WITH c AS (SELECT vn, count(*) AS n, sum(sum_price) AS billed FROM charges WHERE vn IS NOT NULL GROUP BY vn)
SELECT v.vstdate,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT v.hn) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE v.vn IN (SELECT vn FROM diagnoses WHERE vn IS NOT NULL)) AS BIGINT) AS with_diagnosis,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS charge_lines,
       CAST(coalesce(sum(c.billed), 0) AS DECIMAL(38,3)) AS billed
FROM visits v LEFT JOIN c ON v.vn = c.vn
GROUP BY v.vstdate
