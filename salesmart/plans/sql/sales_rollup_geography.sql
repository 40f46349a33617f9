-- uses: fact_sales, customer_geography
SELECT CAST(f.date_key // 10000 AS INTEGER) AS invoice_year,
       CASE grouping(g.continent, g.country_name, g.state_province_name)
         WHEN 0 THEN 'state' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'all' END AS level,
       g.continent, g.country_name, g.state_province_name,
       CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM fact_sales f LEFT JOIN customer_geography g ON g.customer_id = f.customer_key
GROUP BY GROUPING SETS (
  (1, g.continent, g.country_name, g.state_province_name), (1, g.continent, g.country_name), (1, g.continent), (1))
