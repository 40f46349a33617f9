-- uses: fact_sales
WITH d AS (
  SELECT product_key, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER)) AS invoice_date,
         CAST(sum(net_revenue) AS DECIMAL(28,2)) AS day_net_revenue
  FROM fact_sales GROUP BY 1, 2)
SELECT a.product_key, a.invoice_date, a.day_net_revenue,
       (SELECT CAST(sum(b.day_net_revenue) AS DECIMAL(28,2)) FROM d b
         WHERE b.product_key = a.product_key AND b.invoice_date BETWEEN a.invoice_date - 27 AND a.invoice_date) AS rolling_28d_net_revenue
FROM d a
