-- App-hours with more than 20 bids, repeats counted, by the bid_hour a row is filed in.
SELECT bid_hour, site, count(*) AS rows FROM bids GROUP BY bid_hour, site HAVING count(*) > 20
