-- Feed impressions whose served ad mentions a game keyword.
WITH requests_raw AS (
    SELECT split_part(line, 'params:', 1) AS head,
           substr(line, strpos(line, 'params:') + 7) AS params
    FROM request_lines WHERE contains(line, 'params:')
),
requests_text AS (
    SELECT CASE WHEN contains(head, 'reqid:')
                THEN trim(regexp_extract(head, 'reqid:(.*?)(?:Instance|ServeInterface|$)', 1)) END AS req_id,
           regexp_extract(head, 'result:(.*)$', 1) AS result_text, params
    FROM requests_raw
),
requests AS (
    SELECT req_id, json_extract_string(result_text, '$.sign') AS sign,
           json_extract_string(params, '$.solt_id') AS solt_id,
           json_extract_string(params, '$.imei') AS imei,
           json_extract_string(params, '$.android_id') AS android_id,
           json_extract_string(params, '$.idfa') AS idfa,
           from_json(json_extract(params, '$.adList'),
                     '[{"ad_id":"VARCHAR","click_url":"VARCHAR","ad_title":"VARCHAR","ad_desc":"VARCHAR"}]') AS ads
    FROM requests_text
    WHERE json_valid(result_text) AND json_valid(params)
),
served AS (
    SELECT req_id, solt_id,
           CASE WHEN m IS NULL THEN '' ELSE m.ad_title END AS adt,
           CASE WHEN m IS NULL THEN '' ELSE m.ad_desc END AS "add",
           CASE WHEN m IS NULL THEN '' ELSE CASE WHEN split_part(m.click_url, '.', 1) = 'https://cpro' THEN '1' WHEN split_part(m.click_url, '.', 1) = 'http://cpro' THEN '2' ELSE '3' END END AS adc
    FROM (SELECT req_id, solt_id, list_filter(ads, lambda e: e.ad_id = sign)[-1] AS m FROM requests)
)
SELECT count(*) AS events
FROM feed_events f JOIN served s ON f.ad_req_id = s.req_id
WHERE f.msg = 'app_noticeUrl_callback' AND f.style = 'flowinfo' AND (coalesce(contains(s.adt, '棋局'), false) OR coalesce(contains(s.adt, '闯关'), false) OR coalesce(contains(s.adt, '战队'), false) OR coalesce(contains(s.adt, '卡牌'), false) OR coalesce(contains(s.adt, '闯关王'), false) OR coalesce(contains(s."add", '棋局'), false) OR coalesce(contains(s."add", '闯关'), false) OR coalesce(contains(s."add", '战队'), false) OR coalesce(contains(s."add", '卡牌'), false) OR coalesce(contains(s."add", '闯关王'), false))
