-- Patients with a diabetes diagnosis: first and last dates, visits, physician flag.
SELECT v.hn, min(d.vstdate) AS first_dm_date, max(d.vstdate) AS last_dm_date,
       CAST(count(DISTINCT d.vn) AS BIGINT) AS dm_visits,
       CAST(max(CASE WHEN starts_with(p.provider_type_code, '01') THEN 1 ELSE 0 END) AS INTEGER) AS physician_recorded
FROM diagnoses d JOIN visits v ON d.vn = v.vn LEFT JOIN providers p ON d.doctor = p.code
WHERE substr(upper(rtrim(d.icd10, ' ')), 1, 3) BETWEEN 'E10' AND 'E14' AND v.hn IS NOT NULL
GROUP BY v.hn
