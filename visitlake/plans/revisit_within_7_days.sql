-- Visits followed by the same patient's next visit within seven days.
WITH s AS (
  SELECT vn, hn, vstdate,
         lead(vn) OVER w AS next_vn, lead(vstdate) OVER w AS next_date
  FROM visits WHERE hn IS NOT NULL
  WINDOW w AS (PARTITION BY hn ORDER BY vstdate, vsttime NULLS FIRST, vn)
)
SELECT vn, hn, next_vn, CAST(next_date - vstdate AS INTEGER) AS days_between
FROM s WHERE next_vn IS NOT NULL AND next_date - vstdate <= 7
