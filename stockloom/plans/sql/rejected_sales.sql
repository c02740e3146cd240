WITH copies AS (
    SELECT *, min(ingest_order) OVER (PARTITION BY date, store_id, product_id, transaction_id) AS first_ingest_order,
           [quantity::VARCHAR, selling_price::VARCHAR, discount_pct::VARCHAR, revenue::VARCHAR, cost::VARCHAR,
            profit::VARCHAR, promotion_id] AS content
    FROM fact_sales_raw
)
SELECT c.ingest_order, c.first_ingest_order,
       CASE WHEN c.ingest_order > f.ingest_order AND c.content IS NOT DISTINCT FROM f.content THEN 'duplicate'
            WHEN c.ingest_order > f.ingest_order THEN 'conflicting_duplicate'
            WHEN c.selling_price IS NULL THEN 'missing_price'
            WHEN c.selling_price <= 0 THEN 'invalid_price'
            WHEN c.quantity IS NULL THEN 'missing_quantity'
            WHEN c.quantity < 0 THEN 'negative_quantity' END AS reason
FROM copies c JOIN copies f ON f.ingest_order = c.first_ingest_order
WHERE reason IS NOT NULL
