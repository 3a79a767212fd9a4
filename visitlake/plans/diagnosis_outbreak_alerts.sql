WITH cases AS (
  SELECT date_trunc('week', v.vstdate)::DATE AS week_start, left(upper(rtrim(d.icd10, ' ')), 3) AS category, count(DISTINCT v.hn) AS cases
  FROM diagnoses d JOIN visits v USING (vn)
  WHERE rtrim(d.icd10, ' ') <> ''
  GROUP BY ALL
), weeks AS (
  SELECT c.week_start, c.category, c.cases, coalesce(b.cases, 0) AS earlier
  FROM cases c CROSS JOIN range(1, 9) w(n)
  LEFT JOIN cases b ON b.category = c.category AND b.week_start = c.week_start - (7 * w.n)::INTEGER
), compared AS (
  SELECT week_start, category, cases, avg(earlier) AS expected, stddev_pop(earlier) AS spread
  FROM weeks GROUP BY ALL
)
SELECT *, (cases >= 3 AND cases > round(expected + 3 * spread, 4))::INTEGER AS alert
FROM compared
WHERE week_start >= (SELECT min(vstdate) + 56 FROM visits)
