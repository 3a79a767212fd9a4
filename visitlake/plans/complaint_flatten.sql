-- Each recorded complaint on one line, cut to 255 characters.
WITH f AS (
  SELECT vn, trim(regexp_replace(cc, '\r\n|\r|\n', ' ', 'g'), ' ') AS flat FROM visits WHERE cc IS NOT NULL
)
SELECT vn, substr(flat, 1, 255) AS chiefcomp, CAST(length(flat) AS INTEGER) AS flat_length,
       CAST(CASE WHEN length(flat) > 255 THEN 1 ELSE 0 END AS INTEGER) AS was_cut
FROM f
