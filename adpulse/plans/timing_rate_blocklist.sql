-- Busy apps (more than 10 bids) where more than 70% of device-app pairs are regular:
-- on distinct times, at least one gap and distinct gaps at most half of the gaps.
WITH busy AS (SELECT site FROM bids GROUP BY site HAVING count(*) > 10),
times AS (
    SELECT DISTINCT deviceid, site, epoch(try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS ts
    FROM bids
    WHERE deviceid IS NOT NULL AND site IN (SELECT site FROM busy)
      AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
gaps AS (
    SELECT deviceid, site, ts - lag(ts) OVER (PARTITION BY deviceid, site ORDER BY ts) AS gap
    FROM times
),
pairs AS (
    SELECT deviceid, site,
           CASE WHEN count(gap) >= 1 AND count(DISTINCT gap) <= 0.5 * count(gap) THEN 1 ELSE 0 END AS flag
    FROM gaps GROUP BY deviceid, site
)
SELECT site, count(*) AS pairs, CAST(sum(flag) AS BIGINT) AS flagged, sum(flag) / count(*) AS rate
FROM pairs GROUP BY site HAVING sum(flag) / count(*) > 0.7
