-- uses: clean_sales
WITH totals AS (
    SELECT p.promotion_id, p.product_id, start_date, end_date, p.discount_pct, campaign_type, channel, marketing_cost,
           count(ingest_order) AS sale_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue, coalesce(sum(cost), 0)::DECIMAL(24, 2) AS cost_of_goods,
           coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit
    FROM fact_promotions p LEFT JOIN clean_sales s ON s.promotion_id = p.promotion_id GROUP BY ALL
)
SELECT *, (round((profit - marketing_cost) * 100000 / nullif(marketing_cost * 100, 0))::HUGEINT
           * 0.001)::DECIMAL(24, 3) AS roi
FROM totals
