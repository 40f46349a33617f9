-- uses: fact_sales
WITH d AS (
  SELECT customer_key, make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), CAST(date_key % 100 AS INTEGER)) AS dt,
         count(DISTINCT invoice_key) AS invoices, sum(net_revenue) AS nr
  FROM fact_sales GROUP BY 1, 2),
m AS (SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR dt - lag(dt) OVER w > 30 THEN 1 ELSE 0 END AS s FROM d
      WINDOW w AS (PARTITION BY customer_key ORDER BY dt)),
e AS (SELECT *, sum(s) OVER (PARTITION BY customer_key ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT customer_key, min(dt) AS episode_start, max(dt) AS episode_end, CAST(sum(invoices) AS BIGINT) AS invoices,
       CAST(sum(nr) AS DECIMAL(28,2)) AS net_revenue
FROM e GROUP BY customer_key, ep
