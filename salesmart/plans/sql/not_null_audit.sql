-- uses: dim_customer
SELECT 'dim_customer' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
  SELECT 'customer_key' AS c, count(*) FILTER (WHERE customer_key IS NULL) AS n FROM dim_customer
  UNION ALL SELECT 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM dim_customer
  UNION ALL SELECT 'open_date_key', count(*) FILTER (WHERE open_date_key IS NULL) FROM dim_customer
  UNION ALL SELECT 'delivery_city', count(*) FILTER (WHERE delivery_city IS NULL) FROM dim_customer
  UNION ALL SELECT 'delivery_state_province', count(*) FILTER (WHERE delivery_state_province IS NULL) FROM dim_customer
  UNION ALL SELECT 'delivery_country', count(*) FILTER (WHERE delivery_country IS NULL) FROM dim_customer)
