-- Header columns of each exported visit of the window.
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_hn ORDER BY person_id) AS rn
    FROM persons WHERE patient_hn IS NOT NULL) WHERE rn = 1
), v AS (
  SELECT v.*, p.person_id, p.cid, p.pname, p.sex, p.nationality, p.citizenship,
         s.name AS scheme_name, s.pttype_std_code,
         replace(replace(v.pttypeno, '-', ''), ' ', '') AS card
  FROM visits v
  JOIN p ON v.hn = p.patient_hn
  LEFT JOIN schemes s ON v.pttype = s.pttype
  WHERE v.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
    AND v.seq_id IS NOT NULL AND v.cc IS NOT NULL
)
SELECT vn AS hdc_date,
       '07801' AS hospcode,
       CAST(seq_id AS VARCHAR) AS seq,
       CAST(vstdate AS VARCHAR) AS date_serv,
       lpad(CAST(person_id AS VARCHAR), 9, '0') AS pid,
       CASE WHEN trim(hn, ' ') = trim(cid, ' ') THEN 'xxx' ELSE trim(hn, ' ') END AS hn,
       'xxx' AS cid,
       pname AS patient_pname,
       sex,
       lpad(nationality, 3, '0') AS nation,
       lpad(citizenship, 3, '0') AS race,
       pttype_std_code AS instype,
       concat_ws('|', scheme_name, CASE WHEN card = trim(cid, ' ') THEN 'xxx' ELSE card END) AS insid,
       hospmain AS main,
       hospsub AS hsub,
       substr(trim(regexp_replace(cc, '\r\n|\r|\n', ' ', 'g'), ' '), 1, 255) AS chiefcomp
FROM v
