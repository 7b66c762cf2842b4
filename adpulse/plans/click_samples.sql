-- Labelled click-through samples: valid bids joined to the first valid
-- impression of the same request and day, labelled by a same-day click.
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
)
SELECT b.dateline, b.request_id, b.site, b.categoryid, b.region, b.width, b.height,
       b.stype, b.position, b.bkid, b.mid, b.dt, b.pf, b.min_cpm, b.bklevel, b.plantype,
       b.grouptype, b.nt, b.browser, b.kernel, b.dtbrand, b.dtmodel,
       s.month, s.week, s.dayofweek, s.hour, s.channel, s.cid, s.adgroupid, s.tp,
       s.planid, s.svs, s.baseprice,
       CAST(CASE WHEN c.reqid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS clicked
FROM valid_bids b
JOIN first_shows s ON s.dateline = b.dateline AND s.reqid = b.request_id
LEFT JOIN clicked c ON c.dateline = s.dateline AND c.reqid = s.reqid
