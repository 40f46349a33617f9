-- uses: fact_sales
SELECT CAST(date_key // 10000 AS INTEGER) AS invoice_year,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 1 THEN net_revenue END) AS DECIMAL(28,2)) AS m01,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 2 THEN net_revenue END) AS DECIMAL(28,2)) AS m02,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 3 THEN net_revenue END) AS DECIMAL(28,2)) AS m03,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 4 THEN net_revenue END) AS DECIMAL(28,2)) AS m04,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 5 THEN net_revenue END) AS DECIMAL(28,2)) AS m05,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 6 THEN net_revenue END) AS DECIMAL(28,2)) AS m06,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 7 THEN net_revenue END) AS DECIMAL(28,2)) AS m07,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 8 THEN net_revenue END) AS DECIMAL(28,2)) AS m08,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 9 THEN net_revenue END) AS DECIMAL(28,2)) AS m09,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 10 THEN net_revenue END) AS DECIMAL(28,2)) AS m10,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 11 THEN net_revenue END) AS DECIMAL(28,2)) AS m11,
  CAST(sum(CASE WHEN (date_key // 100) % 100 = 12 THEN net_revenue END) AS DECIMAL(28,2)) AS m12,
  CAST(sum(net_revenue) AS DECIMAL(28,2)) AS total
FROM fact_sales GROUP BY 1
