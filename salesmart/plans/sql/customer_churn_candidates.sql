-- uses: fact_sales
SELECT customer_key, invoices, last_invoice_date, CAST(DATE '2024-12-31' - last_invoice_date AS INTEGER) AS days_since_last
FROM (SELECT customer_key, count(DISTINCT invoice_key) AS invoices,
             make_date(CAST(max(date_key) // 10000 AS INTEGER), CAST(max(date_key) // 100 % 100 AS INTEGER), CAST(max(date_key) % 100 AS INTEGER)) AS last_invoice_date
      FROM fact_sales GROUP BY 1)
WHERE invoices >= 3 AND DATE '2024-12-31' - last_invoice_date >= 180
