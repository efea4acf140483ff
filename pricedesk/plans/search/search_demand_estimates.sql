SELECT * EXCLUDE (promo_filter) FROM estimates_by_promo WHERE promo_filter = 'ALL'
