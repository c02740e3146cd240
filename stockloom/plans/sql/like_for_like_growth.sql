-- uses: clean_sales
WITH trading_days AS (
    SELECT date, max(date) OVER () AS recent_end FROM fact_sales_raw
    WHERE selling_price > 0 AND quantity >= 0 AND date <= coalesce((SELECT max(date) FROM fact_inventory), date)
),
bounds AS (
    SELECT recent_end, ((recent_end - min(date) + 1) // 14 * 7)::INT AS days,
           recent_end - days + 1 AS recent_start, recent_start - days AS prior_start
    FROM trading_days WHERE recent_end - date < 728 GROUP BY recent_end
),
periods AS (
    SELECT category, prior_start, recent_start, recent_end,
           coalesce(sum(revenue) FILTER (date < recent_start), 0)::DECIMAL(24, 2) AS prior_revenue,
           coalesce(sum(revenue) FILTER (date >= recent_start), 0)::DECIMAL(24, 2) AS recent_revenue,
           (round((recent_revenue - prior_revenue) * 1000000 / nullif(prior_revenue * 100, 0))::HUGEINT
            * 0.0001)::DECIMAL(24, 4) AS growth_pct
    FROM clean_sales JOIN bounds ON date BETWEEN prior_start AND recent_end JOIN dim_product USING (product_id)
    GROUP BY category, prior_start, recent_start, recent_end
)
SELECT category, prior_revenue, recent_revenue, growth_pct,
       row_number() OVER (ORDER BY growth_pct DESC NULLS FIRST, category NULLS LAST)::INT AS rank_no,
       prior_start, recent_start, recent_end
FROM periods
