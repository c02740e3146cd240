WITH marked AS (
    SELECT *, max(date) OVER (PARTITION BY store_id, product_id) AS last_date,
           NOT coalesce(lag(stockout_flag) OVER days AND lag(date) OVER days = date - 1, false) AS follows_break
    FROM fact_inventory WINDOW days AS (PARTITION BY store_id, product_id ORDER BY date)
),
numbered AS (
    SELECT *, sum(follows_break::INT) OVER (PARTITION BY store_id, product_id ORDER BY date) AS episode_no
    FROM marked WHERE stockout_flag
)
SELECT store_id, product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS stockout_days,
       coalesce(sum(sold), 0)::BIGINT AS units_sold, bool_or(date = last_date) AS ongoing
FROM numbered GROUP BY store_id, product_id, episode_no
