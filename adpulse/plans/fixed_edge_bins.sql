-- Smallest of the edges 0, 1, 2, 5, 10 at or above each floor price; 1e11 above all.
SELECT sample_id, floor_price,
       CASE WHEN floor_price IS NULL THEN NULL WHEN floor_price <= 0 THEN 0.0
            WHEN floor_price <= 1 THEN 1.0 WHEN floor_price <= 2 THEN 2.0
            WHEN floor_price <= 5 THEN 5.0 WHEN floor_price <= 10 THEN 10.0 ELSE 1e11 END AS bin
FROM scored_requests
