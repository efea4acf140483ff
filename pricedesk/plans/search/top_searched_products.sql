SELECT * EXCLUDE (promo_filter) FROM top_searched_by_promo WHERE promo_filter = 'ALL'
