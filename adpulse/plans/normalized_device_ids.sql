SELECT deviceid,
       CASE WHEN deviceid = '' THEN 'has_no_deviceid'
            WHEN length(deviceid) = 32 THEN deviceid
            ELSE md5(upper(deviceid)) END AS normalized
FROM (SELECT DISTINCT deviceid FROM bids WHERE deviceid IS NOT NULL)
