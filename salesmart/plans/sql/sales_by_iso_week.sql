-- uses: fact_sales
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS iso_week, count(*) AS lines,
       count(DISTINCT invoice_key) AS invoices, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM (SELECT *, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER)) AS d FROM fact_sales)
GROUP BY 1, 2
