SELECT min_cpm, CAST(sign(min_cpm) * (abs(min_cpm) // 1000000) AS BIGINT) AS cpm
FROM (SELECT DISTINCT min_cpm FROM bids WHERE min_cpm IS NOT NULL)
