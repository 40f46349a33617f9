-- uses: fact_sales, current_stock_items, current_suppliers
SELECT i.supplier_id, f.month_key, max(s.supplier_name) AS supplier_name,
       CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue,
       CAST(coalesce(sum(f.cost_amount), 0) AS DECIMAL(28,2)) AS cost_amount,
       CAST(coalesce(sum(f.net_profit), 0) AS DECIMAL(28,2)) AS margin
FROM fact_sales f LEFT JOIN current_stock_items i ON i.stock_item_id = f.product_key
LEFT JOIN current_suppliers s ON s.supplier_id = i.supplier_id GROUP BY 1, 2
