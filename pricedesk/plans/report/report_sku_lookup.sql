SELECT * FROM price_comparison_report WHERE sku = '2880'
