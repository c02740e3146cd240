SELECT order_id, if(o.order_id IS NULL, d.supplier_id, o.supplier_id) AS supplier_id,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN actual_date IS NULL THEN 'open'
            WHEN promised_date IS NULL THEN 'no_promise' WHEN actual_date <= promised_date THEN 'on_time'
            ELSE 'late' END AS fulfilment_status,
       (actual_date - promised_date)::INT AS delay_days, o.quantity_ordered::BIGINT - quantity_received AS short_units
FROM fact_orders o FULL JOIN fact_supplier_deliveries d USING (order_id)
