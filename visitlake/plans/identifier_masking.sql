-- Every visit with its patient and card numbers masked as the export masks them.
WITH p AS (
  SELECT patient_hn, cid FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_hn ORDER BY person_id) AS rn
    FROM persons WHERE patient_hn IS NOT NULL) WHERE rn = 1
)
SELECT v.vn,
       CASE WHEN trim(v.hn, ' ') = trim(p.cid, ' ') THEN 'xxx' ELSE trim(v.hn, ' ') END AS hn_masked,
       CASE WHEN replace(replace(v.pttypeno, '-', ''), ' ', '') = trim(p.cid, ' ') THEN 'xxx'
            ELSE replace(replace(v.pttypeno, '-', ''), ' ', '') END AS card_masked
FROM visits v LEFT JOIN p ON v.hn = p.patient_hn
