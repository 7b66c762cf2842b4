-- Every (app, other app) pair of busy apps over 2024-03-14..16 bids where the other app
-- shares at least half of the app's devices, both having more than one device.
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
)
SELECT sh.s AS site, sh.t AS other, sh.k AS shared, na.n AS audience, nb.n AS other_audience,
       sh.k / na.n AS share
FROM shared sh JOIN audience na ON na.site = sh.s JOIN audience nb ON nb.site = sh.t
WHERE na.n > 1 AND nb.n > 1 AND 2 * sh.k >= na.n
