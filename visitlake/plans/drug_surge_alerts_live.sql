WITH c AS (
  SELECT CAST(date_trunc('week', vstdate) AS date) AS week_start, icode, vn,
         last_update >= date_trunc('week', vstdate) + INTERVAL 14 DAYS AS late
  FROM charges SEMI JOIN drugs USING (icode)),
w AS (
  SELECT week_start, icode, count(DISTINCT vn) FILTER (NOT late) AS visits, count(*) FILTER (late) AS late_rows
  FROM c GROUP BY ALL),
e AS (
  SELECT w.*, CASE WHEN week_start >= DATE '2025-05-05' THEN coalesce(
    (SELECT sum(b.visits) FROM w b WHERE b.icode = w.icode AND b.week_start BETWEEN w.week_start - 28 AND w.week_start - 7), 0) / 4.0 END AS expected
  FROM w)
SELECT week_start, icode, visits, late_rows, CAST(expected AS double) AS expected,
       CASE WHEN visits >= 5 AND visits > 2 * expected THEN 1 ELSE 0 END AS alert
FROM e
