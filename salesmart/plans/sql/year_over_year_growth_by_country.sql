-- uses: fact_sales, customer_geography
WITH cy AS (
  SELECT g.country_name AS delivery_country, CAST(f.date_key // 10000 AS INTEGER) AS invoice_year,
         CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
  FROM fact_sales f LEFT JOIN customer_geography g ON g.customer_id = f.customer_key GROUP BY 1, 2)
SELECT a.delivery_country, a.invoice_year, a.net_revenue, b.net_revenue AS prior_net_revenue,
       CASE WHEN b.net_revenue <> 0 AND a.net_revenue IS NOT NULL
            THEN (CAST(a.net_revenue AS DOUBLE) - CAST(b.net_revenue AS DOUBLE)) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM cy a LEFT JOIN cy b ON a.delivery_country IS NOT DISTINCT FROM b.delivery_country AND b.invoice_year = a.invoice_year - 1
