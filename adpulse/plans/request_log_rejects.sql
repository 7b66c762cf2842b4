-- Request lines holding 'params:' whose result or params JSON does not parse.
WITH raw AS (
    SELECT file_name, line, split_part(line, 'params:', 1) AS head,
           substr(line, strpos(line, 'params:') + 7) AS params
    FROM request_lines WHERE contains(line, 'params:')
)
SELECT file_name, line FROM raw
WHERE NOT (json_valid(regexp_extract(head, 'result:(.*)$', 1)) AND json_valid(params))
