-- uses: fact_sales, customer_geography
SELECT g.country_name AS delivery_country, CAST(f.date_key // 10000 AS INTEGER) AS invoice_year,
       count(*) AS lines, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(f.net_profit) AS DECIMAL(28,2)) AS net_profit
FROM fact_sales f LEFT JOIN customer_geography g ON g.customer_id = f.customer_key
GROUP BY 1, 2
