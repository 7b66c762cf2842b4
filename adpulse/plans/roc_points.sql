-- TPR and FPR at thresholds 0.0 .. 1.0: score < t is negative, anything else positive.
WITH t AS (SELECT unnest(CAST([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0] AS DOUBLE[])) AS threshold),
c AS (
    SELECT t.threshold,
           sum(CASE WHEN s.label = 1 AND NOT coalesce(s.score < t.threshold, false) THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN s.label = 1 AND coalesce(s.score < t.threshold, false) THEN 1 ELSE 0 END) AS fn,
           sum(CASE WHEN s.label = 0 AND NOT coalesce(s.score < t.threshold, false) THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN s.label = 0 AND coalesce(s.score < t.threshold, false) THEN 1 ELSE 0 END) AS tn
    FROM t, scored_requests s WHERE s.label IS NOT NULL GROUP BY t.threshold
)
SELECT threshold, CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS tpr,
       CASE WHEN fp + tn <> 0 THEN fp / (fp + tn) END AS fpr
FROM c
