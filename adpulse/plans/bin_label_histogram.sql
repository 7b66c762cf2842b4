-- Starting bins of the floor price (edges at ranks floor(i*N/100) of the N distinct
-- values when N > 100, else each value) with bad (label 0), good and total counts.
WITH kept AS (
    SELECT floor_price AS value, label AS target FROM scored_requests
    WHERE floor_price >= 0 AND label IS NOT NULL
),
d AS (
    SELECT value, row_number() OVER (ORDER BY value) - 1 AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT value FROM kept)
),
edges AS (
    SELECT DISTINCT d.value AS edge FROM d, range(1, 100) t(i)
    WHERE d.n > 100 AND d.r = (t.i * d.n) // 100
),
binned AS (
    SELECT CASE WHEN (SELECT count(*) FROM edges) = 0 THEN value
                ELSE coalesce((SELECT min(edge) FROM edges WHERE edge >= value), 1e11) END AS bin,
           target
    FROM kept
)
SELECT bin, CAST(sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS good, count(*) AS total
FROM binned GROUP BY bin
