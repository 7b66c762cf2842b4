-- Model-ready bids: device hash, click tag and nine category indices as doubles.
WITH frame AS (
    SELECT b.*, CASE WHEN c.reqid IS NULL THEN 0 ELSE 1 END AS positive_tag,
           md5(upper(b.deviceid)) AS md5edid,
           CAST(hour(try_strptime(b.time, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) AS hour
    FROM bids b
    LEFT JOIN (SELECT DISTINCT reqid FROM ad_clicks WHERE reqid IS NOT NULL AND starts_with(pt, '10')) c
           ON c.reqid = b.req
),
long AS (
    SELECT 'channel' AS "column", CAST("channel" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'hour' AS "column", CAST("hour" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'dt' AS "column", CAST("dt" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'pf' AS "column", CAST("pf" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'nt' AS "column", CAST("nt" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'browser' AS "column", CAST("browser" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'kernel' AS "column", CAST("kernel" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'dtbrand' AS "column", CAST("dtbrand" AS VARCHAR) AS value FROM frame
    UNION ALL SELECT 'dtmodel' AS "column", CAST("dtmodel" AS VARCHAR) AS value FROM frame
),
counts AS (SELECT "column", value, count(*) AS rows FROM long GROUP BY "column", value),
known AS (SELECT "column", count(*) AS k FROM counts WHERE value IS NOT NULL GROUP BY "column"),
idx AS (
    SELECT c."column", c.value, c.rows,
           CAST(CASE WHEN c.value IS NULL THEN coalesce(k.k, 0)
                     ELSE row_number() OVER (PARTITION BY c."column", c.value IS NULL
                                             ORDER BY c.rows DESC, c.value) - 1 END AS INTEGER) AS "index",
           CAST(coalesce(k.k, 0) + 1 AS INTEGER) AS size
    FROM counts c LEFT JOIN known k USING ("column")
)
SELECT b.md5edid, b.positive_tag,
       [CAST(i_channel."index" AS DOUBLE), CAST(i_hour."index" AS DOUBLE), CAST(i_dt."index" AS DOUBLE), CAST(i_pf."index" AS DOUBLE), CAST(i_nt."index" AS DOUBLE), CAST(i_browser."index" AS DOUBLE), CAST(i_kernel."index" AS DOUBLE), CAST(i_dtbrand."index" AS DOUBLE), CAST(i_dtmodel."index" AS DOUBLE)] AS features
FROM frame b
LEFT JOIN idx i_channel ON i_channel."column" = 'channel' AND i_channel.value IS NOT DISTINCT FROM CAST(b."channel" AS VARCHAR)
LEFT JOIN idx i_hour ON i_hour."column" = 'hour' AND i_hour.value IS NOT DISTINCT FROM CAST(b."hour" AS VARCHAR)
LEFT JOIN idx i_dt ON i_dt."column" = 'dt' AND i_dt.value IS NOT DISTINCT FROM CAST(b."dt" AS VARCHAR)
LEFT JOIN idx i_pf ON i_pf."column" = 'pf' AND i_pf.value IS NOT DISTINCT FROM CAST(b."pf" AS VARCHAR)
LEFT JOIN idx i_nt ON i_nt."column" = 'nt' AND i_nt.value IS NOT DISTINCT FROM CAST(b."nt" AS VARCHAR)
LEFT JOIN idx i_browser ON i_browser."column" = 'browser' AND i_browser.value IS NOT DISTINCT FROM CAST(b."browser" AS VARCHAR)
LEFT JOIN idx i_kernel ON i_kernel."column" = 'kernel' AND i_kernel.value IS NOT DISTINCT FROM CAST(b."kernel" AS VARCHAR)
LEFT JOIN idx i_dtbrand ON i_dtbrand."column" = 'dtbrand' AND i_dtbrand.value IS NOT DISTINCT FROM CAST(b."dtbrand" AS VARCHAR)
LEFT JOIN idx i_dtmodel ON i_dtmodel."column" = 'dtmodel' AND i_dtmodel.value IS NOT DISTINCT FROM CAST(b."dtmodel" AS VARCHAR)
