SELECT
  CASE WHEN req IS NULL OR req = '' THEN '-1' ELSE req END AS req,
  CASE WHEN channel IS NULL OR channel = '' THEN '-1' ELSE channel END AS channel,
  CASE WHEN bid_hour IS NULL OR bid_hour = '' THEN '-1' ELSE bid_hour END AS bid_hour,
  CASE WHEN time IS NULL OR time = '' THEN '-1' ELSE time END AS time,
  CASE WHEN deviceid IS NULL OR deviceid = '' THEN '-1' ELSE deviceid END AS deviceid,
  CASE WHEN site IS NULL OR site = '' THEN '-1' ELSE site END AS site,
  CASE WHEN categoryid IS NULL OR categoryid = '' THEN '-1' ELSE categoryid END AS categoryid,
  CASE WHEN region IS NULL OR region = '' THEN '-1' ELSE region END AS region,
  CASE WHEN width IS NULL OR width = '' THEN '-1' ELSE width END AS width,
  CASE WHEN height IS NULL OR height = '' THEN '-1' ELSE height END AS height,
  CASE WHEN stype IS NULL OR stype = '' THEN '-1' ELSE stype END AS stype,
  CASE WHEN position IS NULL OR position = '' THEN '-1' ELSE position END AS position,
  CASE WHEN bkid IS NULL OR bkid = '' THEN '-1' ELSE bkid END AS bkid,
  CASE WHEN mid IS NULL OR mid = '' THEN '-1' ELSE mid END AS mid,
  CASE WHEN dt IS NULL OR dt = '' THEN '-1' ELSE dt END AS dt,
  CASE WHEN pf IS NULL OR pf = '' THEN '-1' ELSE pf END AS pf,
  coalesce(min_cpm, 9) AS min_cpm,
  CASE WHEN bklevel IS NULL OR bklevel = '' THEN '-1' ELSE bklevel END AS bklevel,
  CASE WHEN plantype IS NULL OR plantype = '' THEN '-1' ELSE plantype END AS plantype,
  CASE WHEN grouptype IS NULL OR grouptype = '' THEN '-1' ELSE grouptype END AS grouptype,
  CASE WHEN nt IS NULL OR nt = '' THEN '-1' ELSE nt END AS nt,
  CASE WHEN browser IS NULL OR browser = '' THEN '-1' ELSE browser END AS browser,
  CASE WHEN kernel IS NULL OR kernel = '' THEN '-1' ELSE kernel END AS kernel,
  CASE WHEN dtbrand IS NULL OR dtbrand = '' THEN '-1' ELSE dtbrand END AS dtbrand,
  CASE WHEN dtmodel IS NULL OR dtmodel = '' THEN '-1' ELSE dtmodel END AS dtmodel,
  CASE WHEN ua IS NULL OR ua = '' THEN '-1' ELSE ua END AS ua,
  CASE WHEN usertagstr IS NULL OR usertagstr = '' THEN '-1' ELSE usertagstr END AS usertagstr
FROM bids
