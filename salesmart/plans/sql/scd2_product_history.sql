WITH d AS (
  SELECT stock_item_id, stock_item_name, supplier_id, unit_price, recommended_retail_price, CAST(last_edited_when AS DATE) AS valid_from FROM stock_items
  QUALIFY row_number() OVER (PARTITION BY stock_item_id, CAST(last_edited_when AS DATE)
    ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1),
k AS (
  SELECT *, lag(valid_from) OVER w IS NULL
      OR stock_item_name IS DISTINCT FROM lag(stock_item_name) OVER w
      OR supplier_id IS DISTINCT FROM lag(supplier_id) OVER w
      OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
      OR recommended_retail_price IS DISTINCT FROM lag(recommended_retail_price) OVER w AS keep
  FROM d WINDOW w AS (PARTITION BY stock_item_id ORDER BY valid_from))
SELECT stock_item_id, stock_item_name, supplier_id, unit_price, recommended_retail_price, valid_from,
       lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from) IS NULL AS is_current
FROM k WHERE keep
