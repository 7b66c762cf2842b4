-- Price band of each distinct win price of the ad log.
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
prices AS (SELECT DISTINCT winprice, CASE WHEN regexp_matches(winprice, '^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$') THEN TRY_CAST(winprice AS DOUBLE) END AS value
           FROM ad_lines WHERE winprice IS NOT NULL)
SELECT winprice, value,
       CAST(CASE WHEN value IS NULL THEN NULL WHEN value <= 5 THEN 0
                 ELSE least(10, ceil(value / 5) - 1) END AS INTEGER) AS bucket
FROM prices
