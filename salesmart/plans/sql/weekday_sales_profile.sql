-- uses: fact_sales
SELECT CAST(dayofweek(make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER))) + 1 AS INTEGER) AS day_of_week,
       count(DISTINCT invoice_key) AS invoices, count(*) AS lines, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(net_revenue) AS DOUBLE) / count(DISTINCT invoice_key) AS revenue_per_invoice
FROM fact_sales GROUP BY 1
