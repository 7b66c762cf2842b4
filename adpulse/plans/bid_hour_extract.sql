SELECT time,
       CASE WHEN regexp_matches(time, '^[^ ]* ([^:]*):')
            THEN regexp_extract(time, '^[^ ]* ([^:]*):', 1) END AS hour_text,
       TRY_CAST(CASE WHEN regexp_matches(time, '^[^ ]* ([^:]*):')
                     THEN regexp_extract(time, '^[^ ]* ([^:]*):', 1) END AS INTEGER) AS hour
FROM (SELECT DISTINCT time FROM bids WHERE time IS NOT NULL)
