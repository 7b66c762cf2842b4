WITH placeholders(id) AS (
    VALUES (''), ('null'), ('unknown'), ('000000000000000'), ('0000000000000000'),
           ('00000000-0000-0000-0000-000000000000'), ('02:00:00:00:00:00'), ('111111111111111')
),
banned AS (SELECT id FROM placeholders UNION SELECT md5(upper(id)) FROM placeholders)
SELECT * FROM bids
WHERE deviceid IS NOT NULL AND deviceid NOT IN (SELECT id FROM banned)
