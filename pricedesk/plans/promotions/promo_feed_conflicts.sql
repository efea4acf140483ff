SELECT promo_day, state_code, sku,
       CASE WHEN o.feed IS NULL THEN 'tracking_only'
            WHEN t.feed IS NULL THEN 'offers_only'
            WHEN t.campaign IS DISTINCT FROM o.campaign THEN 'campaign'
            WHEN t.regular_price IS DISTINCT FROM o.regular_price THEN 'price'
       END AS conflict_kind,
       t.campaign AS tracking_campaign, o.campaign AS offers_campaign,
       t.regular_price AS tracking_price, o.regular_price AS offers_price
FROM (SELECT * REPLACE (if(state_code = 'TJL', 'TRJ', state_code) AS state_code)
      FROM daily_promotions WHERE feed = 'tracking') t
FULL JOIN (SELECT * FROM daily_promotions WHERE feed = 'offers') o
USING (promo_day, state_code, sku)
WHERE conflict_kind IS NOT NULL
