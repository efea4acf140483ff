WITH readings AS (
    SELECT DISTINCT site, product_link, effective_day, current_price FROM competitor_scrapes
), usual AS (
    SELECT site, product_link, median(current_price::DOUBLE)::DECIMAL(28, 3) AS median_price,
           count(*) AS positive_readings
    FROM readings
    WHERE current_price > 0
    GROUP BY ALL
)
SELECT r.*, median_price,
       CASE WHEN current_price > 2 * median_price THEN 'high'
            WHEN 2 * current_price < median_price THEN 'low' END AS direction,
       positive_readings
FROM readings r
JOIN usual USING (site, product_link)
WHERE positive_readings >= 5 AND direction IS NOT NULL
