WITH checked AS (
    SELECT today.date, today.store_id, today.product_id, today.closing_stock,
           today.closing_stock - (today.opening_stock::BIGINT - today.sold + today.received) AS balance_error,
           CASE WHEN today.date - earlier.date = 1
                THEN today.opening_stock::BIGINT - earlier.closing_stock END AS carry_error,
           coalesce(today.date - earlier.date - 1, 0)::INT AS missing_days
    FROM fact_inventory today ASOF LEFT JOIN fact_inventory earlier
      ON today.store_id = earlier.store_id AND today.product_id = earlier.product_id AND today.date > earlier.date
)
SELECT * FROM checked WHERE balance_error <> 0 OR carry_error <> 0 OR missing_days > 0 OR closing_stock < 0
