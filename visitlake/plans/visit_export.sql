-- The 44-column monitoring export for the window 2025-07-01..2025-07-31, run time
-- 2025-08-01 09:00:00, engine label 'test', facility 07801.
WITH h AS (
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
), dg AS (
WITH d AS (
  SELECT vn, doctor,
         upper(rtrim(icd10, ' ')) AS code,
         coalesce(regexp_full_match(trim(diagtype, ' '), '0*1'), false) AS principal,
         CASE WHEN coalesce(regexp_full_match(trim(diagtype, ' '), '[0-9]+'), false)
              THEN '1' || lpad(CAST(length(ltrim(trim(diagtype, ' '), '0')) AS VARCHAR), 6, '0') || ltrim(trim(diagtype, ' '), '0')
              ELSE '0' END AS tk
  FROM diagnoses
  WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND vn IS NOT NULL
), dp AS (
  SELECT d.*,
         '[' || p.code || ']' || p.fname AS name_label,
         '[' || p.provider_type_code || ']' || p.provider_type_name AS type_label,
         coalesce(starts_with(p.provider_type_code, '01'), false) AS is_phys,
         coalesce('1' || d.code, '0') AS ck
  FROM d LEFT JOIN providers p ON d.doctor = p.code
), l_code AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s, count(*) AS n
  FROM (SELECT vn, code AS v, min(tk) AS k FROM dp WHERE code IS NOT NULL GROUP BY vn, code) GROUP BY vn
), l_doc AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s
  FROM (SELECT vn, doctor AS v, min(tk) AS k FROM dp WHERE doctor IS NOT NULL GROUP BY vn, doctor) GROUP BY vn
), l_type AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s
  FROM (SELECT vn, type_label AS v, min(tk) AS k FROM dp WHERE type_label IS NOT NULL GROUP BY vn, type_label) GROUP BY vn
), l_name AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s
  FROM (SELECT vn, name_label AS v, min(tk) AS k FROM dp WHERE name_label IS NOT NULL GROUP BY vn, name_label) GROUP BY vn
), l_pdx AS (
  SELECT vn, string_agg(DISTINCT code, ',' ORDER BY code) AS s
  FROM dp WHERE principal AND code IS NOT NULL GROUP BY vn
), l_ptype AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s
  FROM (SELECT vn, type_label AS v, min(ck) AS k FROM dp WHERE principal AND type_label IS NOT NULL GROUP BY vn, type_label) GROUP BY vn
), l_pname AS (
  SELECT vn, string_agg(v, ',' ORDER BY k, v) AS s
  FROM (SELECT vn, name_label AS v, min(ck) AS k FROM dp WHERE principal AND name_label IS NOT NULL GROUP BY vn, name_label) GROUP BY vn
), g AS (
  SELECT vn,
         CAST(max(CASE WHEN principal THEN 1 ELSE 0 END) AS INTEGER) AS check_has_pdx,
         CAST(max(CASE WHEN substr(code, 1, 3) BETWEEN 'E10' AND 'E14' AND is_phys THEN 1 ELSE 0 END) AS INTEGER) AS doctor_dm
  FROM dp GROUP BY vn
)
SELECT g.vn,
       l_code.s AS list_diag_code,
       l_doc.s AS provider_id,
       l_type.s AS providertype,
       l_name.s AS provider_fname,
       l_pdx.s AS pdx,
       l_ptype.s || '-' || l_pname.s AS list_diagnosis_provider,
       CAST(coalesce(l_code.n, 0) AS BIGINT) AS count_diag,
       g.check_has_pdx,
       g.doctor_dm
FROM g
LEFT JOIN l_code USING (vn) LEFT JOIN l_doc USING (vn) LEFT JOIN l_type USING (vn)
LEFT JOIN l_name USING (vn) LEFT JOIN l_pdx USING (vn) LEFT JOIN l_ptype USING (vn)
LEFT JOIN l_pname USING (vn)
), ch AS (
WITH c AS (
  SELECT c.vn, c.icode, c.qty * c.cost AS line_cost, c.sum_price,
         dr.icode IS NOT NULL AS is_drug, c.qty * dr.unitcost AS ucost, c.qty * dr.unitprice AS uprice
  FROM charges c LEFT JOIN drugs dr ON c.icode = dr.icode
  WHERE c.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND c.vn IS NOT NULL
)
SELECT vn,
       CAST(trunc(sum(line_cost), 2) AS DECIMAL(38,2)) AS cost,
       CAST(trunc(sum(sum_price), 2) AS DECIMAL(38,2)) AS price,
       CAST(trunc(sum(CASE WHEN is_drug THEN ucost ELSE 0 END), 2) AS DECIMAL(38,2)) AS actualpay,
       CAST(trunc(sum(CASE WHEN is_drug THEN uprice ELSE 0 END), 2) AS DECIMAL(38,2)) AS pay_price,
       CAST(count(DISTINCT icode) AS BIGINT) AS count_all,
       CAST(count(DISTINCT CASE WHEN is_drug THEN icode END) AS BIGINT) AS count_drug
FROM c GROUP BY vn
), dr AS (
WITH lg AS (
  SELECT lower(login) AS login_key, min(code) AS code
  FROM (SELECT code, unnest(logins) AS login FROM providers) WHERE login IS NOT NULL GROUP BY 1
), lp AS (
  SELECT lg.login_key, p.code,
         '[' || p.code || ']' || p.fname AS name_label,
         '[' || p.provider_type_code || ']' || p.provider_type_name AS type_label
  FROM lg JOIN providers p ON lg.code = p.code
), c AS (
  SELECT c.vn, c.doctor, dr.name,
         lower(dr.name || '|qty=' || CAST(c.qty AS VARCHAR) || '|sum_price=' || CAST(c.sum_price AS VARCHAR)) AS entry,
         lp.code AS login_provider, lp.name_label, lp.type_label
  FROM charges c
  LEFT JOIN drugs dr ON c.icode = dr.icode
  LEFT JOIN lp ON lower(c.staff) = lp.login_key
  WHERE c.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31' AND c.vn IS NOT NULL
)
SELECT vn,
       string_agg(DISTINCT entry, ',' ORDER BY entry) FILTER (WHERE name IS NOT NULL) AS list_drug,
       string_agg(DISTINCT name_label, ',' ORDER BY name_label) FILTER (WHERE name IS NOT NULL) AS list_drug_provider,
       string_agg(DISTINCT type_label, ',' ORDER BY type_label) FILTER (WHERE name IS NOT NULL) AS list_drug_provider_type,
       string_agg(DISTINCT coalesce(doctor, login_provider), ',' ORDER BY coalesce(doctor, login_provider)) FILTER (WHERE name IS NOT NULL) AS list_drug_doctor_code
FROM c GROUP BY vn
), pr AS (
WITH lines AS (
  SELECT e.vn, e.doctor,
         upper(rtrim(coalesce(k.icd10tm_operation_code, k.icd9cm), ' ')) AS procedure_code,
         CASE WHEN upper(rtrim(k.treatment, ' ')) = 'Y' THEN 1 ELSE 0 END AS dent_treatment,
         'dental' AS source
  FROM dental_events e JOIN dental_codes k ON e.tmcode = k.code
  WHERE e.vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
  UNION ALL
  SELECT o.vn, o.doctor,
         upper(rtrim(coalesce(nullif(c.icd9cm, ''), nullif(o.icd9, ''), nullif(c.icd10tm, ''),
                              nullif(a.icd10tm_operation_code, '')), ' ')),
         0, 'eroper'
  FROM operations o
  LEFT JOIN operation_codes c ON o.er_oper_code = c.er_oper_code
  LEFT JOIN operation_areas a ON o.er_oper_code_area_id = a.er_oper_code_area_id
  WHERE CAST(o.begin_date_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
), lp AS (
  SELECT l.*, '[' || p.code || ']' || p.fname AS name_label,
         '[' || p.provider_type_code || ']' || p.provider_type_name AS type_label
  FROM lines l LEFT JOIN providers p ON l.doctor = p.code
  WHERE l.procedure_code IS NOT NULL AND l.vn IS NOT NULL
)
SELECT vn,
       CAST(count(DISTINCT procedure_code) AS BIGINT) AS count_procedure,
       string_agg(DISTINCT procedure_code, ',' ORDER BY procedure_code) AS list_procedure,
       string_agg(DISTINCT name_label, ',' ORDER BY name_label) AS list_procedure_provider,
       string_agg(DISTINCT type_label, ',' ORDER BY type_label) AS list_procedure_provider_type,
       CAST(max(CASE WHEN source = 'dental' THEN 1 ELSE 0 END) AS INTEGER) AS check_procedure_dental,
       CAST(max(dent_treatment) AS INTEGER) AS check_dent_treatment
FROM lp GROUP BY vn
)
SELECT h.hdc_date,
       '2025-08-01 09:00:00' AS export_stamp,
       '2025-07-01' AS start_date,
       '2025-07-31' AS stop_date,
       h.hospcode, h.seq, h.date_serv, h.pid, h.hn, h.cid, h.patient_pname,
       'test' AS patient_fname,
       '[2025-08-04 13:26:23]' AS patient_lname,
       h.sex, h.nation, h.race, h.instype, h.insid, h.main, h.hsub, h.chiefcomp,
       CAST(ch.cost AS VARCHAR) AS cost,
       CAST(ch.price AS VARCHAR) AS price,
       CAST(ch.pay_price AS VARCHAR) AS pay_price,
       CAST(ch.actualpay AS VARCHAR) AS actualpay,
       CAST(dg.count_diag AS VARCHAR) AS count_diag_use,
       dg.list_diag_code, dg.pdx, dg.list_diagnosis_provider, dg.provider_id, dg.providertype,
       dg.provider_fname,
       'xxx' AS provider_lname,
       CAST(pr.count_procedure AS VARCHAR) AS count_procedure_use,
       pr.list_procedure AS list_procedure_code,
       pr.list_procedure_provider,
       CAST(ch.count_drug AS VARCHAR) AS count_drug_use,
       dr.list_drug AS list_drug_name,
       dr.list_drug_provider,
       '0' AS has_dent, '0' AS list_dent_code, '0' AS list_dent_name,
       CAST(dg.doctor_dm AS VARCHAR) AS doctor_dm,
       '2025-08-01 09:00:00' AS import_datetimestamp
FROM h
LEFT JOIN ch ON h.hdc_date = ch.vn
LEFT JOIN dr ON h.hdc_date = dr.vn
LEFT JOIN dg ON h.hdc_date = dg.vn
LEFT JOIN pr ON h.hdc_date = pr.vn
