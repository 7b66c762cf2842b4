SELECT region, substr(region, 1, 2) AS prefix
FROM (SELECT DISTINCT region FROM bids WHERE region IS NOT NULL)
