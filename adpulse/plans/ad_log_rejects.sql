-- Ad-log lines that do not hold exactly 31 '||' tokens (trailing empty tokens ignored).
WITH ad_tokens AS (
    SELECT file_name, line, string_split(line, '||') AS t FROM ad_log_lines
),
sized AS (
    SELECT file_name, line,
           coalesce(list_max(list_transform(t, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0) AS tokens
    FROM ad_tokens
)
SELECT file_name, line, CAST(tokens AS INTEGER) AS tokens FROM sized WHERE tokens <> 31
