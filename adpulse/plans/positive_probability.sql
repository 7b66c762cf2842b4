-- Last probability rounded to 5 decimals, and the second one of a two-element vector.
SELECT sample_id,
       CAST(round(CAST(probability[-1] AS DECIMAL(18, 10)), 5) AS DOUBLE) AS last_prob,
       CASE WHEN probability IS NULL THEN NULL WHEN len(probability) = 2 THEN probability[2]
            ELSE 0.0 END AS real_prob
FROM scored_requests
