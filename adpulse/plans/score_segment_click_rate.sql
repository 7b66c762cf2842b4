-- Rows, positives and positive rate per score segment.
SELECT CAST(CASE WHEN score IS NULL THEN NULL WHEN score < 0.1 THEN 10 WHEN score < 0.2 THEN 9 WHEN score < 0.3 THEN 8 WHEN score < 0.4 THEN 7 WHEN score < 0.5 THEN 6 WHEN score < 0.6 THEN 5 WHEN score < 0.7 THEN 4 WHEN score < 0.8 THEN 3 WHEN score < 0.9 THEN 2 ELSE 1 END AS INTEGER) AS segment, count(*) AS rows,
       CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS positive_rate
FROM scored_requests WHERE score IS NOT NULL AND label IS NOT NULL
GROUP BY 1
