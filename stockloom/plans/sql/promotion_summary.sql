-- uses: clean_sales
WITH promoted AS (
    SELECT promotion_id, sum(quantity) AS sold, sum(revenue) AS taken, sum(profit) AS earned
    FROM clean_sales GROUP BY ALL
),
totals AS (
    SELECT discount_pct, campaign_type, channel, count(*) AS promotions, count(sold) AS promotions_with_sales,
           coalesce(sum(sold), 0)::BIGINT AS units, coalesce(sum(taken), 0)::DECIMAL(24, 2) AS revenue,
           coalesce(sum(earned), 0)::DECIMAL(24, 2) AS profit,
           coalesce(sum(marketing_cost), 0)::DECIMAL(24, 2) AS marketing_cost
    FROM fact_promotions LEFT JOIN promoted USING (promotion_id) GROUP BY discount_pct, campaign_type, channel
)
SELECT *, (profit - marketing_cost) / nullif(marketing_cost, 0) AS roi FROM totals
