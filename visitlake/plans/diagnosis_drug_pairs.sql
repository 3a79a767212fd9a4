-- Per principal diagnosis code and drug, the visits that have both.
WITH d AS (
  SELECT DISTINCT vn, upper(rtrim(icd10, ' ')) AS code FROM diagnoses
  WHERE vn IS NOT NULL AND icd10 IS NOT NULL AND coalesce(regexp_full_match(trim(diagtype, ' '), '0*1'), false)
), m AS (SELECT DISTINCT c.vn, c.icode FROM charges c JOIN drugs g ON c.icode = g.icode WHERE c.vn IS NOT NULL)
SELECT d.code, m.icode, CAST(count(*) AS BIGINT) AS visits FROM d JOIN m ON d.vn = m.vn GROUP BY 1, 2
