-- Segment 10 for scores below 0.1 down to 1 for 0.9 and above.
SELECT sample_id, score, CAST(CASE WHEN score IS NULL THEN NULL WHEN score < 0.1 THEN 10 WHEN score < 0.2 THEN 9 WHEN score < 0.3 THEN 8 WHEN score < 0.4 THEN 7 WHEN score < 0.5 THEN 6 WHEN score < 0.6 THEN 5 WHEN score < 0.7 THEN 4 WHEN score < 0.8 THEN 3 WHEN score < 0.9 THEN 2 ELSE 1 END AS INTEGER) AS segment FROM scored_requests
