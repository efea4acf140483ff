WITH matrix AS (
    SELECT * REPLACE (if((SELECT legacy FROM edition), a_card_price, b_card_price) AS b_card_price)
    FROM competitor_price_matrix
), paired AS (
    SELECT row_id, units, unit_price, discount, m.*, (SELECT basic FROM edition) AS unchecked
    FROM allocated_sales s
    LEFT JOIN matrix m ON m.sku = s.sku AND m.effective_day = s.order_day
), kept AS (
    SELECT row_id, units, discount,
           CASE WHEN unchecked OR 2 * unit_price >= COLUMNS('^[ab]_.*')
                                  AND unit_price <= 2 * COLUMNS('^[ab]_.*')
                THEN COLUMNS('^[ab]_.*') END AS "\0"
    FROM paired
)
SELECT row_id, COLUMNS('^[ab]_.*'),
       round(COLUMNS('^([ab]_.*)_price') * units, 2) AS "\1_valued",
       a_regular_price - a_current_price AS a_current_discount,
       a_regular_price - a_card_price AS a_card_discount,
       b_regular_price - b_current_price AS b_current_discount,
       b_regular_price - b_card_price AS b_card_discount,
       1 - round((discount / nullif(a_current_discount, 0))::DECIMAL(38, 10), 2) AS a_current_index,
       1 - round((discount / nullif(a_card_discount, 0))::DECIMAL(38, 10), 2) AS a_card_index,
       1 - round((discount / nullif(b_current_discount, 0))::DECIMAL(38, 10), 2) AS b_current_index,
       1 - round((discount / nullif(b_card_discount, 0))::DECIMAL(38, 10), 2) AS b_card_index
FROM kept
