-- What each raw page-view label becomes as a 0/1 tag and as a number.
WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM page_view_lines),
labels AS (SELECT CASE WHEN len(f) >= 3 THEN f[-1] END AS label FROM fields)
SELECT label, CASE WHEN label = '1' THEN 1 ELSE 0 END AS tag,
       CASE WHEN regexp_full_match(label, '[-+]?[0-9]+') THEN TRY_CAST(label AS INTEGER) END AS number, count(*) AS rows
FROM labels GROUP BY label
