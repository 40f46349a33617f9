-- uses: fact_sales, customer_history, geography
WITH v AS (
  SELECT customer_id, delivery_city_id,
         CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 THEN NULL ELSE valid_from END AS vf,
         valid_to AS vt
  FROM customer_history),
f AS (SELECT *, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER)) AS d FROM fact_sales)
SELECT g.country_name AS delivery_country, CAST(f.date_key // 10000 AS INTEGER) AS invoice_year, count(*) AS lines,
       CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue, CAST(sum(f.net_profit) AS DECIMAL(28,2)) AS net_profit
FROM f
LEFT JOIN v ON v.customer_id = f.customer_key AND (v.vf IS NULL OR v.vf <= f.d) AND (v.vt IS NULL OR f.d < v.vt)
LEFT JOIN geography g ON g.city_id = v.delivery_city_id
GROUP BY 1, 2
