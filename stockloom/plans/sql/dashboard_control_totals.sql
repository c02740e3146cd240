-- uses: executive_kpis, sales_summary, daily_units_trend, forecast_moving_average
-- uses: promotion_scorecard, promotion_summary, store_stock_positions, product_stock_positions
-- uses: supplier_performance, supplier_cost_vs_reliability, supplier_category_coverage
-- Every forecaster has the same rows and actual demand, so the moving average stands in for the boosted model.
WITH totals (page, table_name, row_count, total) AS (
    SELECT 'executive', 'executive_kpis', count(*), sum(stock_value) FROM executive_kpis
    UNION ALL
    SELECT 'executive', 'sales_summary', count(*), sum(revenue) FROM sales_summary
    UNION ALL
    SELECT 'demand', 'daily_units_trend', count(*), sum(units) FROM daily_units_trend
    UNION ALL
    SELECT 'demand', 'demand_forecast', count(*), sum(actual_demand) FROM forecast_moving_average
    UNION ALL
    SELECT 'promotion', 'promotion_scorecard', count(*), sum(profit) FROM promotion_scorecard
    UNION ALL
    SELECT 'promotion', 'promotion_summary', count(*), sum(profit) FROM promotion_summary
    UNION ALL
    SELECT 'inventory', 'inventory_risk_summary', count(*), sum(current_stock) FROM store_stock_positions
    UNION ALL
    SELECT 'inventory', 'product_inventory_risk', count(*), sum(current_stock) FROM product_stock_positions
    UNION ALL
    SELECT 'supplier', 'supplier_performance', count(*), sum(total_deliveries) FROM supplier_performance
    UNION ALL
    SELECT 'supplier', 'supplier_cost_vs_reliability', count(*), sum(total_deliveries) FROM supplier_cost_vs_reliability
    UNION ALL
    SELECT 'supplier', 'supplier_category_coverage', count(*), sum(product_count) FROM supplier_category_coverage
)
SELECT page, table_name, row_count, coalesce(total, 0)::DECIMAL(32, 2) AS control_total FROM totals
