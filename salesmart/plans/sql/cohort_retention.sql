-- uses: fact_sales
WITH act AS (SELECT DISTINCT customer_key, month_key FROM fact_sales),
coh AS (SELECT customer_key, min(month_key) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month,
       CAST((a.month_key // 100 - c.cohort_month // 100) * 12 + a.month_key % 100 - c.cohort_month % 100 AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM act a JOIN coh c USING (customer_key) JOIN sz s USING (cohort_month)
GROUP BY 1, 2, 3
