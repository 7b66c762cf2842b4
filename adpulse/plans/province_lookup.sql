WITH single AS (
    SELECT region, count(*) AS n, min(province) AS province FROM region_map GROUP BY region
)
SELECT r.region, CASE WHEN s.n = 1 THEN s.province ELSE '00000' END AS province
FROM (SELECT DISTINCT region FROM bids WHERE region IS NOT NULL) r
LEFT JOIN single s USING (region)
