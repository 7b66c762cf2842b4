-- Confusion counts and rates of hard predictions; a zero denominator gives NULL.
WITH c AS (SELECT CAST(sum(CASE WHEN label = 1 AND prediction = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
           CAST(sum(CASE WHEN label = 1 AND prediction = 0.0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
           CAST(sum(CASE WHEN label = 0 AND prediction = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
           CAST(sum(CASE WHEN label = 0 AND prediction = 0.0 THEN 1 ELSE 0 END) AS BIGINT) AS tn FROM scored_requests WHERE label IS NOT NULL)
SELECT tp, fn, fp, tn, CASE WHEN tp + fn + fp + tn <> 0 THEN (tp + tn) / (tp + fn + fp + tn) END AS accuracy,
       CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp <> 0 AND tp + fn <> 0 AND tp <> 0
            THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1 FROM c
