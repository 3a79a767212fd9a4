WITH s AS (
  SELECT DISTINCT c.* FROM charges c JOIN drugs USING (icode) WHERE units IN ('tab', 'เม็ด') AND qty >= 1),
days AS (
  SELECT v.hn, s.icode, s.vstdate + CAST(unnest(range(s.qty)) AS int) AS day FROM s JOIN visits v USING (vn)),
held AS (SELECT hn, icode, day, count(*) AS supplies FROM days GROUP BY ALL HAVING count(*) > 1),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY hn, icode ORDER BY day) AS int) AS run FROM held)
SELECT hn, icode, min(day) AS first_day, max(day) AS last_day, max(supplies) AS most_supplies,
       CAST(sum(supplies - 1) AS bigint) AS spare_tablets
FROM runs GROUP BY hn, icode, run
