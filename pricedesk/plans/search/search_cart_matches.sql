SELECT DISTINCT s.*, c.sku, n.product, c.quantity, p.campaign,
       if(p.campaign IS NULL, 'No', 'Yes') AS is_promo
FROM final_app_searches s
JOIN cart_add_lines c ON c.session_id = s.session_id
JOIN catalog_names n ON n.sku = c.sku AND contains(n.product, s.search_term)
LEFT JOIN daily_promotions p
       ON p.feed = 'offers' AND p.sku = c.sku AND p.promo_day = s.event_ts::DATE
      AND p.state_code = if(s.facility_id = 6, 'TRJ', 'LIMA')
