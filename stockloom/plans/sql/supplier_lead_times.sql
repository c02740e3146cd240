WITH leads AS (
    SELECT o.supplier_id, date_trunc('quarter', order_date)::DATE AS quarter_start, actual_date - order_date AS lead
    FROM fact_orders o JOIN fact_supplier_deliveries USING (order_id) WHERE order_date <= actual_date
)
SELECT supplier_id, quarter_start, count(*) AS deliveries, avg(lead) AS mean_lead_days,
       stddev_samp(lead) AS sd_lead_days, list(lead ORDER BY lead)[(95 * count(*) + 99) // 100]::INT AS p95_lead_days,
       base_lead_time_days AS quoted_lead_days, sum((lead > base_lead_time_days)::INT)::BIGINT AS over_quote
FROM leads JOIN dim_supplier USING (supplier_id)
GROUP BY supplier_id, quarter_start, base_lead_time_days
