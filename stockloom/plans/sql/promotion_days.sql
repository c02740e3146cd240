-- uses: scheduled_promotions
SELECT product_id, date, promotion_id, coalesce(discount_pct, 0)::DECIMAL(5, 4) AS discount_pct,
       count(*) OVER product_day AS active_promotions
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM scheduled_promotions)
WINDOW product_day AS (PARTITION BY product_id, date)
QUALIFY promotion_id = max(promotion_id) OVER product_day
