-- uses: clean_sales, yearly_holidays
WITH dated AS (
    SELECT category, date, quantity, avg(quantity) OVER (PARTITION BY category) AS category_mean,
           strftime(date, '%m-%d') IN (FROM yearly_holidays) AS is_holiday
    FROM clean_sales JOIN dim_product USING (product_id) WHERE date IS NOT NULL
),
levelled AS (
    SELECT *, unnest(['weekday', 'month', 'holiday']) AS factor,
           unnest([isodow(date) - 1, month(date), is_holiday::INT])::INT AS factor_level
    FROM dated
)
SELECT category, factor, factor_level, count(*) AS sale_rows, avg(quantity) AS mean_quantity,
       avg(quantity) / nullif(max(category_mean), 0) AS demand_index
FROM levelled GROUP BY category, factor, factor_level
