WITH page_days AS (
    SELECT site, effective_day, max(regular_price) AS regular, max(current_price) AS offered,
           max(card_price) AS card
    FROM competitor_scrapes
    GROUP BY site, product_link, effective_day
    HAVING regular > 0 AND offered > 0
)
SELECT site, date_trunc('week', effective_day)::DATE AS week_start, count(*) AS page_days,
       count(*) FILTER (offered < regular) AS discounted_days,
       count(*) FILTER (card > 0 AND card < offered) AS card_days,
       avg((regular - offered) / regular) FILTER (offered < regular) AS mean_depth,
       median((regular - offered) / regular) FILTER (offered < regular) AS median_depth
FROM page_days
GROUP BY ALL
