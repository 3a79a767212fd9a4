-- Per patient, runs of consecutive visits with the same insurance code.
WITH s AS (
  SELECT hn, vstdate, pttype, row_number() OVER w AS pos,
         CASE WHEN row_number() OVER w = 1 OR pttype IS DISTINCT FROM lag(pttype) OVER w THEN 1 ELSE 0 END AS starts
  FROM visits WHERE hn IS NOT NULL
  WINDOW w AS (PARTITION BY hn ORDER BY vstdate, vsttime NULLS FIRST, vn)
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY hn ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_no FROM s
)
SELECT hn, CAST(run_no AS INTEGER) AS run_no, any_value(pttype) AS pttype, min(vstdate) AS valid_from,
       max(vstdate) AS valid_to, CAST(count(*) AS BIGINT) AS visits
FROM r GROUP BY hn, run_no
