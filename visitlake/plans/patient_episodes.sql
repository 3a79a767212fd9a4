-- Each patient's visits grouped into episodes split by gaps of more than 30 days.
WITH s AS (
  SELECT vn, hn, vstdate,
         CASE WHEN lag(vstdate) OVER w IS NULL OR vstdate - lag(vstdate) OVER w > 30 THEN 1 ELSE 0 END AS starts,
         row_number() OVER w AS pos
  FROM visits WHERE hn IS NOT NULL
  WINDOW w AS (PARTITION BY hn ORDER BY vstdate, vsttime NULLS FIRST, vn)
), e AS (
  SELECT *, sum(starts) OVER (PARTITION BY hn ORDER BY pos ROWS UNBOUNDED PRECEDING) AS episode_no FROM s
)
SELECT vn, hn, CAST(episode_no AS INTEGER) AS episode_no,
       min(vstdate) OVER (PARTITION BY hn, episode_no) AS episode_start,
       CAST(count(*) OVER (PARTITION BY hn, episode_no) AS BIGINT) AS episode_visits
FROM e
