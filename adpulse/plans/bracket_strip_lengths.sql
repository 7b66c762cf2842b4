SELECT usertagstr, replace(replace(usertagstr, '[', ''), ']', '') AS stripped,
       CAST(length(usertagstr) AS INTEGER) AS length
FROM (SELECT DISTINCT usertagstr FROM bids WHERE usertagstr IS NOT NULL)
