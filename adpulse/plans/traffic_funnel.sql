-- Distinct requests, won and clicked ones per day, channel and app, with totals at every level.
WITH asked AS (
    SELECT DISTINCT replace(substr(bid_hour, 1, 10), '-', '') AS dateline, req, channel, site FROM bids WHERE length(req) = 32
),
seen AS (
    SELECT a.*, EXISTS (SELECT 1 FROM impressions i WHERE i.dateline = a.dateline AND i.reqid = a.req AND starts_with(i.pt, '10')) AS won,
           EXISTS (SELECT 1 FROM ad_clicks c WHERE c.dateline = a.dateline AND c.reqid = a.req AND starts_with(c.pt, '10')) AS clicked
    FROM asked a
),
counted AS (
    SELECT dateline, channel, site, count(DISTINCT dateline || req) AS requests, count(DISTINCT dateline || req) FILTER (won) AS won,
           count(DISTINCT dateline || req) FILTER (won AND clicked) AS clicked
    FROM seen GROUP BY ROLLUP (dateline, channel, site)
)
SELECT dateline, channel, site, requests, won, clicked, won / requests AS win_rate, clicked / nullif(won, 0) AS click_rate FROM counted
