-- Frequency-ranked index of each value of the bid feature columns; NULL gets the last index.
WITH long AS (
    SELECT 'channel' AS "column", CAST("channel" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'dt' AS "column", CAST("dt" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'pf' AS "column", CAST("pf" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'nt' AS "column", CAST("nt" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'browser' AS "column", CAST("browser" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'kernel' AS "column", CAST("kernel" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'dtbrand' AS "column", CAST("dtbrand" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'dtmodel' AS "column", CAST("dtmodel" AS VARCHAR) AS value FROM bids
    UNION ALL SELECT 'region' AS "column", CAST("region" AS VARCHAR) AS value FROM bids
),
counts AS (SELECT "column", value, count(*) AS rows FROM long GROUP BY "column", value),
known AS (SELECT "column", count(*) AS k FROM counts WHERE value IS NOT NULL GROUP BY "column"),
idx AS (
    SELECT c."column", c.value, c.rows,
           CAST(CASE WHEN c.value IS NULL THEN coalesce(k.k, 0)
                     ELSE row_number() OVER (PARTITION BY c."column", c.value IS NULL
                                             ORDER BY c.rows DESC, c.value) - 1 END AS INTEGER) AS "index",
           CAST(coalesce(k.k, 0) + 1 AS INTEGER) AS size
    FROM counts c LEFT JOIN known k USING ("column")
)
SELECT "column", value, rows, "index" FROM idx
