-- uses: fact_sales, current_customers
SELECT c.buying_group_id, CAST(f.date_key // 10000 AS INTEGER) AS invoice_year,
       CAST((f.date_key // 100 % 100 + 2) // 3 AS INTEGER) AS quarter,
       count(DISTINCT f.customer_key) AS customers, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM fact_sales f LEFT JOIN current_customers c ON c.customer_id = f.customer_key
GROUP BY 1, 2, 3
