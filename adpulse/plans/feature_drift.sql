-- How far the shares of each model input's values have moved from the training days to each scoring day.
WITH valid_shows AS (
    SELECT *, row_number() OVER (
        PARTITION BY dateline, reqid
        ORDER BY logtime NULLS FIRST, month NULLS FIRST, week NULLS FIRST,
                 dayofweek NULLS FIRST, hour NULLS FIRST, channel NULLS FIRST,
                 cid NULLS FIRST, adgroupid NULLS FIRST, tp NULLS FIRST,
                 planid NULLS FIRST, svs NULLS FIRST, baseprice NULLS FIRST,
                 pt NULLS FIRST) AS rn
    FROM impressions
    WHERE reqid IS NOT NULL AND length(reqid) = 32 AND starts_with(pt, '10')
),
first_shows AS (SELECT * FROM valid_shows WHERE rn = 1),
clicked AS (
    SELECT DISTINCT dateline, reqid FROM ad_clicks
    WHERE reqid IS NOT NULL AND starts_with(pt, '10')
),
valid_bids AS (
    SELECT substr(bid_hour, 1, 4) || substr(bid_hour, 6, 2) || substr(bid_hour, 9, 2) AS dateline,
           req AS request_id, *
    FROM bids WHERE req IS NOT NULL AND length(req) = 32
),
samples AS (
SELECT b.dateline, b.request_id, b.site, b.categoryid, b.region, b.width, b.height,
       b.stype, b.position, b.bkid, b.mid, b.dt, b.pf, b.min_cpm, b.bklevel, b.plantype,
       b.grouptype, b.nt, b.browser, b.kernel, b.dtbrand, b.dtmodel,
       s.month, s.week, s.dayofweek, s.hour, s.channel, s.cid, s.adgroupid, s.tp,
       s.planid, s.svs, s.baseprice,
       CAST(CASE WHEN c.reqid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS clicked
FROM valid_bids b
JOIN first_shows s ON s.dateline = b.dateline AND s.reqid = b.request_id
LEFT JOIN clicked c ON c.dateline = s.dateline AND c.reqid = s.reqid
),
inputs AS (
    SELECT dateline, COLUMNS(* EXCLUDE (dateline, request_id, month, week, tp, clicked, min_cpm))::VARCHAR,
           CAST(CAST(trunc(CAST(min_cpm AS DECIMAL(20, 0)) / 1000000) AS BIGINT) AS VARCHAR) AS min_cpm
    FROM samples
),
long AS (SELECT * FROM inputs UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dateline))))),
days AS (SELECT dateline, count(*) AS size FROM samples WHERE dateline IN ('20240315', '20240316') GROUP BY dateline),
before AS (SELECT feature, value, count(*) AS n FROM long WHERE dateline BETWEEN '20240301' AND '20240314' GROUP BY ALL),
after AS (SELECT dateline, feature, value, count(*) AS n FROM long WHERE dateline IN ('20240315', '20240316') GROUP BY ALL),
pairs AS (
    SELECT d.dateline, v.feature, d.size, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS was
    FROM days d CROSS JOIN (SELECT feature, value FROM before UNION SELECT feature, value FROM after) v
    LEFT JOIN before b ON b.feature = v.feature AND b.value IS NOT DISTINCT FROM v.value
    LEFT JOIN after a ON a.dateline = d.dateline AND a.feature = v.feature AND a.value IS NOT DISTINCT FROM v.value
),
training AS (SELECT count(*) AS size FROM samples WHERE dateline BETWEEN '20240301' AND '20240314')
SELECT dateline, feature, sum(abs(n / p.size - was / t.size)) / 2 AS drift, sum(CASE WHEN was = 0 THEN n ELSE 0 END) / any_value(p.size) AS new_share
FROM pairs p, training t WHERE t.size > 0 GROUP BY dateline, feature
