-- uses: fact_sales, customer_geography
SELECT g.sales_territory, f.month_key, count(DISTINCT f.invoice_key) AS invoices,
       count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(28,2)) AS gross_profit
FROM fact_sales f LEFT JOIN customer_geography g ON g.customer_id = f.customer_key
GROUP BY 1, 2
