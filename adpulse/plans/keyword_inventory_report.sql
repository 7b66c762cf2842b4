-- Candidate ads and (ad, keyword) hits over all parsed requests.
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
)
SELECT CAST(coalesce(sum(coalesce(len(ads), 0)), 0) AS BIGINT) AS ads,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(ads, lambda e: (CASE WHEN (coalesce(contains(e.ad_title, '棋局'), false) OR coalesce(contains(e.ad_desc, '棋局'), false)) THEN 1 ELSE 0 END + CASE WHEN (coalesce(contains(e.ad_title, '闯关'), false) OR coalesce(contains(e.ad_desc, '闯关'), false)) THEN 1 ELSE 0 END + CASE WHEN (coalesce(contains(e.ad_title, '战队'), false) OR coalesce(contains(e.ad_desc, '战队'), false)) THEN 1 ELSE 0 END + CASE WHEN (coalesce(contains(e.ad_title, '卡牌'), false) OR coalesce(contains(e.ad_desc, '卡牌'), false)) THEN 1 ELSE 0 END + CASE WHEN (coalesce(contains(e.ad_title, '闯关王'), false) OR coalesce(contains(e.ad_desc, '闯关王'), false)) THEN 1 ELSE 0 END))), 0)), 0) AS BIGINT) AS hits
FROM requests
