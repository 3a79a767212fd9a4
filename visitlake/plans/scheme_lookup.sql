-- Visits per raw insurance code with the exactly matching scheme.
SELECT v.pttype, s.name AS scheme_name, s.pttype_std_code AS instype, CAST(count(*) AS BIGINT) AS visits
FROM visits v LEFT JOIN schemes s ON v.pttype = s.pttype
GROUP BY v.pttype, s.name, s.pttype_std_code
