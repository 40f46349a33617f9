-- uses: fact_sales
-- The stored summary after its last refresh: the fact's current rows per customer, product and month.
SELECT
  customer_key,
  product_key,
  month_key,
  count(*) AS lines,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue,
  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS net_revenue,
  CAST(coalesce(sum(net_profit), 0) AS DECIMAL(28,2)) AS net_profit
FROM fact_sales
GROUP BY ALL
