-- First candidate ad of each request with a non-empty list, with its URL class.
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
SELECT req_id, solt_id, ads[1].ad_title AS adt, CASE WHEN split_part(ads[1].click_url, '.', 1) = 'https://cpro' THEN '1' WHEN split_part(ads[1].click_url, '.', 1) = 'http://cpro' THEN '2' ELSE '3' END AS adc
FROM requests WHERE len(ads) > 0
