-- Per-visit drug entries of the window and the providers behind their staff logins.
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
