-- uses: clean_sales, scheduled_promotions, promotion_days
WITH days AS (
    SELECT *, unnest(generate_series(start_date - 28, end_date, INTERVAL 1 DAY))::DATE AS date FROM scheduled_promotions
),
earned AS (SELECT product_id, date, sum(profit) AS profit FROM clean_sales GROUP BY ALL)
SELECT days.promotion_id, product_id, count(*) FILTER (date >= start_date)::INT AS promo_days,
       coalesce(sum(profit) FILTER (date >= start_date), 0)::DECIMAL(24, 2) AS period_profit,
       count(*) FILTER (active_promotions IS NULL)::INT AS baseline_days,
       coalesce(sum(profit) FILTER (active_promotions IS NULL), 0)::DECIMAL(24, 2) AS baseline_profit,
       period_profit - marketing_cost - baseline_profit::DOUBLE * promo_days / nullif(baseline_days, 0)
           AS incremental_profit
FROM days LEFT JOIN earned USING (product_id, date) LEFT JOIN promotion_days USING (product_id, date)
GROUP BY days.promotion_id, product_id, marketing_cost
