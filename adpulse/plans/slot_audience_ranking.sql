-- Slots ranked by distinct devices that clicked game-keyword feed ads.
WITH keyword_clicks AS (
    SELECT * FROM feed_events
    WHERE (coalesce(contains(ad_title, '棋局'), false) OR coalesce(contains(ad_title, '闯关'), false) OR coalesce(contains(ad_title, '战队'), false) OR coalesce(contains(ad_title, '卡牌'), false) OR coalesce(contains(ad_title, '闯关王'), false) OR coalesce(contains(ad_desc, '棋局'), false) OR coalesce(contains(ad_desc, '闯关'), false) OR coalesce(contains(ad_desc, '战队'), false) OR coalesce(contains(ad_desc, '卡牌'), false) OR coalesce(contains(ad_desc, '闯关王'), false)) AND msg = 'app_noticeUrl_click' AND style = 'flowinfo'
),
slots AS (SELECT code_id, count(DISTINCT imei) AS devices FROM keyword_clicks
          GROUP BY code_id)
SELECT code_id, devices, CAST(row_number() OVER (ORDER BY devices DESC, code_id ASC) AS INTEGER) AS rank
FROM slots
