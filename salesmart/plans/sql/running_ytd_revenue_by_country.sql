-- uses: fact_sales, customer_geography
WITH d AS (
  SELECT g.country_name AS delivery_country,
         make_date(CAST(f.date_key // 10000 AS INTEGER), CAST(f.date_key // 100 % 100 AS INTEGER), CAST(f.date_key % 100 AS INTEGER)) AS invoice_date,
         CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS day_net_revenue
  FROM fact_sales f LEFT JOIN customer_geography g ON g.customer_id = f.customer_key GROUP BY 1, 2)
SELECT delivery_country, invoice_date, day_net_revenue,
       CAST(sum(day_net_revenue) OVER (PARTITION BY delivery_country, year(invoice_date) ORDER BY invoice_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ytd_net_revenue
FROM d
