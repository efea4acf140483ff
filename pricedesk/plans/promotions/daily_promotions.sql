SELECT feed, effective_at::DATE AS promo_day, upper(state_code) AS state_code, sku, campaign,
       regular_price
FROM promo_calendar p
WHERE country = 'PE' AND sku IS NOT NULL AND effective_at IS NOT NULL AND p.state_code IS NOT NULL
  AND (feed = 'offers' OR feed = 'tracking' AND p.state_code IN ('LIMA', 'TJL')
                          AND NOT regexp_matches(sku, 'nuevo|crear', 'i'))
QUALIFY row_number() OVER (
    PARTITION BY feed, promo_day, upper(p.state_code), sku
    ORDER BY effective_at, campaign NULLS LAST, regular_price NULLS LAST) = 1
