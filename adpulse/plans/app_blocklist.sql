-- Overlap apps (another busy app holds at least half of their devices, both with more
-- than one device) over 2024-03-14..16 bids, plus stale apps of the 20240316 snapshot.
WITH recent AS (
    SELECT * FROM bids WHERE substr(bid_hour, 1, 10) IN ('2024-03-14', '2024-03-15', '2024-03-16')
),
busy AS (SELECT site FROM recent GROUP BY site HAVING count(*) > 10),
edges AS (
    SELECT DISTINCT deviceid, site FROM recent
    WHERE deviceid IS NOT NULL AND site IN (SELECT site FROM busy)
),
audience AS (SELECT site, count(*) AS n FROM edges GROUP BY site),
shared AS (
    SELECT a.site AS s, b.site AS t, count(*) AS k
    FROM edges a JOIN edges b ON a.deviceid = b.deviceid AND a.site <> b.site
    GROUP BY a.site, b.site
),
overlap AS (
    SELECT DISTINCT sh.s AS appid FROM shared sh
    JOIN audience na ON na.site = sh.s JOIN audience nb ON nb.site = sh.t
    WHERE na.n > 1 AND nb.n > 1 AND 2 * sh.k >= na.n
),
stale AS (
    SELECT appid FROM apps
    WHERE dateline = '20240316' AND (appname = '' OR NOT starts_with(recentupdatetime, '2024'))
)
SELECT DISTINCT appid, reason FROM (
    SELECT appid, 'overlap' AS reason FROM overlap
    UNION ALL SELECT appid, 'stale' AS reason FROM stale)
WHERE appid IS NOT NULL AND appid <> ''
