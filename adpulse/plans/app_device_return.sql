-- Of each app's devices that were new on a day, the share that came back so many days later.
WITH placeholders(id) AS (
    VALUES (''), ('null'), ('unknown'), ('000000000000000'), ('0000000000000000'),
           ('00000000-0000-0000-0000-000000000000'), ('02:00:00:00:00:00'), ('111111111111111')
),
seen AS (
    SELECT DISTINCT site, deviceid, CAST(substr(bid_hour, 1, 10) AS DATE) AS day FROM bids
    WHERE deviceid NOT IN (SELECT id FROM placeholders UNION SELECT md5(upper(id)) FROM placeholders)
),
dated AS (SELECT *, min(day) OVER (PARTITION BY site, deviceid) AS first_day FROM seen),
sizes AS (SELECT site, first_day, count(DISTINCT deviceid) AS group_size FROM dated GROUP BY ALL)
SELECT site, CAST(first_day AS VARCHAR) AS first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS devices, group_size,
       count(*) / group_size AS return_rate
FROM dated JOIN sizes USING (site, first_day) GROUP BY site, first_day, day, group_size
