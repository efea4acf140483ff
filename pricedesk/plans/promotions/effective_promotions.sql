SELECT promo_day, state_code, sku, coalesce(t.campaign, o.campaign) AS campaign,
       coalesce(t.regular_price,
                if((SELECT legacy FROM edition), round(o.regular_price, 0), o.regular_price))
           AS regular_price
FROM (SELECT * FROM daily_promotions WHERE feed = 'tracking') t
FULL JOIN (SELECT * FROM daily_promotions WHERE feed = 'offers') o
USING (promo_day, state_code, sku)
