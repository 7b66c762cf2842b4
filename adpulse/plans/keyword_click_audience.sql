-- Devices that clicked a feed ad mentioning a game keyword.
WITH keyword_clicks AS (
    SELECT * FROM feed_events
    WHERE (coalesce(contains(ad_title, '棋局'), false) OR coalesce(contains(ad_title, '闯关'), false) OR coalesce(contains(ad_title, '战队'), false) OR coalesce(contains(ad_title, '卡牌'), false) OR coalesce(contains(ad_title, '闯关王'), false) OR coalesce(contains(ad_desc, '棋局'), false) OR coalesce(contains(ad_desc, '闯关'), false) OR coalesce(contains(ad_desc, '战队'), false) OR coalesce(contains(ad_desc, '卡牌'), false) OR coalesce(contains(ad_desc, '闯关王'), false)) AND msg = 'app_noticeUrl_click' AND style = 'flowinfo'
)
SELECT DISTINCT imei FROM keyword_clicks WHERE imei IS NOT NULL
