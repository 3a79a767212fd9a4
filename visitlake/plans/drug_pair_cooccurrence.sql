-- The hundred drug pairs charged together on the most visits.
WITH m AS (SELECT DISTINCT c.vn, c.icode FROM charges c JOIN drugs g ON c.icode = g.icode WHERE c.vn IS NOT NULL),
p AS (SELECT a.icode AS icode_a, b.icode AS icode_b, count(*) AS visits FROM m a JOIN m b ON a.vn = b.vn AND a.icode < b.icode GROUP BY 1, 2)
SELECT CAST(rank AS INTEGER) AS rank, icode_a, icode_b, CAST(visits AS BIGINT) AS visits FROM (
  SELECT *, row_number() OVER (ORDER BY visits DESC, icode_a, icode_b) AS rank FROM p) WHERE rank <= 100
