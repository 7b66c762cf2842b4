-- Click rate by how often a device had been shown an ad; a click belongs to the latest exposure up to it.
WITH ad_tokens AS (
    SELECT file_name, string_split(line, '||') AS t FROM ad_log_lines
),
ad_lines AS (
    SELECT file_name,
           CASE WHEN starts_with(file_name, 'adshow') THEN 0
                WHEN starts_with(file_name, 'adclick') THEN 1 END AS label,
           regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS log_day,
           nullif(regexp_extract(t[1], '^[^=]*=([^=]+)=*$', 1), '') AS "logdatetime",
           nullif(regexp_extract(t[2], '^[^=]*=([^=]+)=*$', 1), '') AS "reqid",
           nullif(regexp_extract(t[3], '^[^=]*=([^=]+)=*$', 1), '') AS "appid",
           nullif(regexp_extract(t[4], '^[^=]*=([^=]+)=*$', 1), '') AS "codeid",
           nullif(regexp_extract(t[5], '^[^=]*=([^=]+)=*$', 1), '') AS "src",
           nullif(regexp_extract(t[6], '^[^=]*=([^=]+)=*$', 1), '') AS "winprice",
           nullif(regexp_extract(t[7], '^[^=]*=([^=]+)=*$', 1), '') AS "reqtime",
           nullif(regexp_extract(t[8], '^[^=]*=([^=]+)=*$', 1), '') AS "ip",
           nullif(regexp_extract(t[9], '^[^=]*=([^=]+)=*$', 1), '') AS "ua",
           nullif(regexp_extract(t[10], '^[^=]*=([^=]+)=*$', 1), '') AS "ostype",
           nullif(regexp_extract(t[11], '^[^=]*=([^=]+)=*$', 1), '') AS "dt",
           nullif(regexp_extract(t[12], '^[^=]*=([^=]+)=*$', 1), '') AS "imei",
           nullif(regexp_extract(t[13], '^[^=]*=([^=]+)=*$', 1), '') AS "idfa",
           nullif(regexp_extract(t[14], '^[^=]*=([^=]+)=*$', 1), '') AS "androidid",
           nullif(regexp_extract(t[15], '^[^=]*=([^=]+)=*$', 1), '') AS "ot",
           nullif(regexp_extract(t[16], '^[^=]*=([^=]+)=*$', 1), '') AS "osver",
           nullif(regexp_extract(t[17], '^[^=]*=([^=]+)=*$', 1), '') AS "vendor",
           nullif(regexp_extract(t[18], '^[^=]*=([^=]+)=*$', 1), '') AS "model",
           nullif(regexp_extract(t[19], '^[^=]*=([^=]+)=*$', 1), '') AS "appver",
           nullif(regexp_extract(t[20], '^[^=]*=([^=]+)=*$', 1), '') AS "adid",
           nullif(regexp_extract(t[21], '^[^=]*=([^=]+)=*$', 1), '') AS "mac",
           nullif(regexp_extract(t[22], '^[^=]*=([^=]+)=*$', 1), '') AS "creativetype",
           nullif(regexp_extract(t[23], '^[^=]*=([^=]+)=*$', 1), '') AS "adw",
           nullif(regexp_extract(t[24], '^[^=]*=([^=]+)=*$', 1), '') AS "adh",
           nullif(regexp_extract(t[25], '^[^=]*=([^=]+)=*$', 1), '') AS "title",
           nullif(regexp_extract(t[26], '^[^=]*=([^=]+)=*$', 1), '') AS "desc",
           nullif(regexp_extract(t[27], '^[^=]*=([^=]+)=*$', 1), '') AS "sw",
           nullif(regexp_extract(t[28], '^[^=]*=([^=]+)=*$', 1), '') AS "sh",
           nullif(regexp_extract(t[29], '^[^=]*=([^=]+)=*$', 1), '') AS "ct",
           nullif(regexp_extract(t[30], '^[^=]*=([^=]+)=*$', 1), '') AS "clcurl"
    FROM ad_tokens
    WHERE coalesce(list_max(list_transform(t, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0) = 31
),
labelled AS (
    SELECT e.log_day, e.adid, c."id", c."adtype", c."width", c."height", c."channel", c."imgsrc", c."imgsrcmd5", c."title", c."desc", c."createtime", c."updatetime",
           e."logdatetime", e."reqid", e."appid", e."codeid", e."src", e."winprice", e."reqtime", e."ip", e."ua", e."ostype", e."dt", e."imei", e."idfa", e."androidid", e."ot", e."osver", e."vendor", e."model", e."appver", e."mac", e."creativetype", e."adw", e."adh", e."sw", e."sh", e."ct", e."clcurl", CAST(e.label AS INTEGER) AS label
    FROM creatives c
    JOIN ad_lines e ON e.adid = c.adid
    WHERE e.label IS NOT NULL AND TRY_CAST(e.src AS INTEGER) = 5 AND e.adid IS NOT NULL
),
events AS (
    SELECT DISTINCT imei, adid, logdatetime, label FROM labelled
    WHERE logdatetime IS NOT NULL AND length(imei) > 2 AND imei NOT IN (
        SELECT unnest([p, md5(upper(p))]) FROM (SELECT unnest(['', 'null', 'unknown', '000000000000000', '0000000000000000',
            '00000000-0000-0000-0000-000000000000', '02:00:00:00:00:00', '111111111111111']) AS p))
),
exposures AS (
    SELECT imei, adid, logdatetime, row_number() OVER w AS exposure, lead(logdatetime) OVER w AS next_time
    FROM events WHERE label = 0 WINDOW w AS (PARTITION BY imei, adid ORDER BY logdatetime)
),
judged AS (
    SELECT exposure, EXISTS (SELECT 1 FROM events c WHERE c.label = 1 AND c.imei = e.imei AND c.adid = e.adid
                             AND c.logdatetime >= e.logdatetime AND (e.next_time IS NULL OR c.logdatetime < e.next_time)) AS clicked
    FROM exposures e
)
SELECT exposure, count(*) AS shown, count(*) FILTER (clicked) AS clicked, count(*) FILTER (clicked) / count(*) AS click_rate
FROM judged GROUP BY exposure
