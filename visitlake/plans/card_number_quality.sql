-- How visit card numbers look, per raw insurance code.
WITH p AS (
  SELECT patient_hn, cid FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_hn ORDER BY person_id) AS rn
    FROM persons WHERE patient_hn IS NOT NULL) WHERE rn = 1
), v AS (
  SELECT v.pttype, v.pttypeno, replace(replace(v.pttypeno, '-', ''), ' ', '') AS card, trim(p.cid, ' ') AS cid
  FROM visits v LEFT JOIN p ON v.hn = p.patient_hn
)
SELECT pttype, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE pttypeno IS NULL) AS BIGINT) AS card_null,
       CAST(count(*) FILTER (WHERE pttypeno IS NOT NULL AND card = '') AS BIGINT) AS card_blank,
       CAST(count(*) FILTER (WHERE card <> '' AND card = cid) AS BIGINT) AS card_is_cid,
       CAST(count(*) FILTER (WHERE pttypeno IS NOT NULL AND card <> '' AND (cid IS NULL OR card <> cid)) AS BIGINT) AS card_other
FROM v GROUP BY pttype
