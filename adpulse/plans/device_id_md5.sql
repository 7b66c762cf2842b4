SELECT deviceid, md5(upper(deviceid)) AS md5edid
FROM (SELECT DISTINCT deviceid FROM bids WHERE deviceid IS NOT NULL)
