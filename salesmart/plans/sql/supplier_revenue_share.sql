-- uses: fact_sales, current_stock_items, current_suppliers
WITH s AS (
  SELECT i.supplier_id, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
  FROM fact_sales f LEFT JOIN current_stock_items i ON i.stock_item_id = f.product_key GROUP BY 1)
SELECT s.supplier_id, p.supplier_name, s.net_revenue,
       CAST(s.net_revenue AS DOUBLE) / CAST(sum(s.net_revenue) OVER () AS DOUBLE) AS revenue_share
FROM s LEFT JOIN current_suppliers p ON p.supplier_id = s.supplier_id
