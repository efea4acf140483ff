SELECT * FROM counted_lines WHERE quantity > 0 AND gross_value > 0 AND item_pack_sku IS NULL
