-- Per-visit diagnosis rollup for the window 2025-07-01..2025-07-31.
-- Ordered lists: each value once, ordered by (least type key of the value, value).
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
