-- Per patient: first and last visit, visits, insurance codes and active months.
SELECT hn, min(vstdate) AS first_visit, max(vstdate) AS last_visit, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT pttype) AS BIGINT) AS schemes,
       CAST(count(DISTINCT strftime(vstdate, '%Y-%m')) AS BIGINT) AS active_months
FROM visits WHERE hn IS NOT NULL GROUP BY hn
