-- Each clicked request with its first click and the latest impression up to that click.
WITH c AS (SELECT reqid, logtime, dateline FROM ad_clicks WHERE length(reqid) = 32 AND starts_with(pt, '10')),
i AS (SELECT reqid, logtime, dateline FROM impressions WHERE length(reqid) = 32 AND starts_with(pt, '10')),
first_click AS (SELECT reqid, min(logtime) AS click_time FROM c GROUP BY reqid),
found AS (
    SELECT f.reqid, f.click_time, (SELECT max(i.logtime) FROM i WHERE i.reqid = f.reqid AND i.logtime <= f.click_time) AS impression_time
    FROM first_click f
)
SELECT reqid AS request_id, click_time, impression_time,
       CAST(epoch(try_strptime(click_time, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(impression_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM c JOIN i USING (reqid, dateline) WHERE c.reqid = found.reqid) AS same_day
FROM found
