-- Samples, clicks and click rate per day and impression channel.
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
clicked AS (
    SELECT DISTINCT dateline, reqid FROM ad_clicks
    WHERE reqid IS NOT NULL AND starts_with(pt, '10')
),
samples AS (
    SELECT s.dateline, s.channel, CASE WHEN c.reqid IS NULL THEN 0 ELSE 1 END AS clicked
    FROM bids b
    JOIN valid_shows s
      ON s.rn = 1 AND s.reqid = b.req
     AND s.dateline = substr(b.bid_hour, 1, 4) || substr(b.bid_hour, 6, 2) || substr(b.bid_hour, 9, 2)
    LEFT JOIN clicked c ON c.dateline = s.dateline AND c.reqid = s.reqid
    WHERE b.req IS NOT NULL AND length(b.req) = 32
)
SELECT dateline, channel, count(*) AS samples, CAST(sum(clicked) AS BIGINT) AS clicks,
       sum(clicked) / count(*) AS click_rate
FROM samples GROUP BY dateline, channel
