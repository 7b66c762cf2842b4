-- Devices, requests, impressions and clicks per shopper label.
WITH shoppers AS (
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
),
asked AS (
    SELECT replace(substr(bid_hour, 1, 10), '-', '') AS day, req, md5(upper(deviceid)) AS device FROM bids WHERE length(req) = 32
),
seen AS (
    SELECT label, device, day || req AS request,
           (day, req) IN (SELECT (dateline, reqid) FROM impressions WHERE starts_with(pt, '10')) AS won,
           (day, req) IN (SELECT (dateline, reqid) FROM ad_clicks WHERE starts_with(pt, '10')) AS clicked
    FROM asked LEFT JOIN shoppers ON md5edid = device
)
SELECT label, count(DISTINCT device) AS devices, count(DISTINCT request) AS requests, count(DISTINCT request) FILTER (won) AS won,
       count(DISTINCT request) FILTER (won AND clicked) AS clicked,
       count(DISTINCT request) FILTER (won AND clicked) / nullif(count(DISTINCT request) FILTER (won), 0) AS click_rate
FROM seen GROUP BY label
