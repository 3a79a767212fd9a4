-- Per month and dental treatment code: events, visits and treatment events.
SELECT strftime(e.vstdate, '%Y-%m') AS month, e.tmcode,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT e.vn) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE upper(rtrim(k.treatment, ' ')) = 'Y') AS BIGINT) AS treatment_events
FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code
GROUP BY 1, 2
