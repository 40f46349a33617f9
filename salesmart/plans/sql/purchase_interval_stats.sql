-- uses: fact_sales
WITH d AS (SELECT DISTINCT customer_key, date_key FROM fact_sales),
dd AS (SELECT customer_key, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER)) AS dt FROM d),
g AS (SELECT customer_key, dt - lag(dt) OVER (PARTITION BY customer_key ORDER BY dt) AS gap FROM dd)
SELECT customer_key, count(*) AS gaps, CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(avg(gap) AS DOUBLE) AS mean_gap_days, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
