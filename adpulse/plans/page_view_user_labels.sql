-- One shopper label per hashed device: the smallest label, with the smallest OS carrying it.
WITH fields AS (
    SELECT string_split(line, chr(9)) AS f FROM page_view_lines
),
views AS (
    SELECT f[2] AS os, f[3] AS device, f[-1] AS raw_label FROM fields WHERE len(f) >= 3
),
kept AS (
    SELECT md5(upper(device)) AS md5edid, os,
           CASE WHEN length(raw_label) > 5 OR raw_label = 'null' THEN 'Unknown' ELSE raw_label END AS label
    FROM views
    WHERE length(device) IN (15, 16, 36) AND device <> '00000000-0000-0000-0000-000000000000'
      AND os IN ('iOS', 'Android')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY md5edid ORDER BY label, os) AS rn FROM kept
)
SELECT md5edid, os, label FROM ranked WHERE rn = 1
