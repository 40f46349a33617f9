-- uses: fact_sales, current_stock_items
SELECT r.invoice_year, CAST(r.rank AS INTEGER) AS rank, r.product_key, s.stock_item_name AS product_name, r.net_profit
FROM (
  SELECT invoice_year, product_key, net_profit,
         row_number() OVER (PARTITION BY invoice_year ORDER BY net_profit DESC NULLS LAST, product_key) AS rank
  FROM (SELECT CAST(date_key // 10000 AS INTEGER) AS invoice_year, product_key,
               CAST(sum(net_profit) AS DECIMAL(28,2)) AS net_profit
        FROM fact_sales GROUP BY 1, 2)) r
LEFT JOIN current_stock_items s ON s.stock_item_id = r.product_key
WHERE r.rank <= 10
