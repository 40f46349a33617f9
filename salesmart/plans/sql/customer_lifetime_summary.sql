-- uses: fact_sales
SELECT customer_key,
       make_date(CAST(min(date_key) // 10000 AS INTEGER), CAST(min(date_key) // 100 % 100 AS INTEGER), CAST(min(date_key) % 100 AS INTEGER)) AS first_invoice_date,
       make_date(CAST(max(date_key) // 10000 AS INTEGER), CAST(max(date_key) // 100 % 100 AS INTEGER), CAST(max(date_key) % 100 AS INTEGER)) AS last_invoice_date,
       count(DISTINCT invoice_key) AS invoices, count(*) AS lines,
       CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue, CAST(sum(net_profit) AS DECIMAL(28,2)) AS net_profit,
       count(DISTINCT month_key) AS active_months
FROM fact_sales GROUP BY customer_key
