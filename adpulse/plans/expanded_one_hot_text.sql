-- Device-type one-hot vector of every bid as comma-separated 0/1 text.
WITH long AS (
    SELECT 'dt' AS "column", CAST("dt" AS VARCHAR) AS value FROM bids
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
SELECT b.req, b.dt,
       array_to_string(list_transform(range(i_dt.size),
                       lambda i: CASE WHEN i = i_dt."index" THEN '1' ELSE '0' END), ',') AS dt_text
FROM bids b
LEFT JOIN idx i_dt ON i_dt."column" = 'dt' AND i_dt.value IS NOT DISTINCT FROM CAST(b."dt" AS VARCHAR)
