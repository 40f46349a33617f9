SELECT 'stock_items' AS table_name, (SELECT count(*) FROM stock_items) AS rows, (SELECT count(DISTINCT stock_item_id) FROM stock_items) AS keys,
  (SELECT count(*) FROM stock_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_items)) AS exact_duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_items)) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM stock_items)) AS relanded_copies,
  (SELECT count(*) FROM (SELECT stock_item_id FROM stock_items GROUP BY 1 HAVING count(DISTINCT last_edited_when) > 1)) AS versioned_keys
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows, (SELECT count(DISTINCT customer_id) FROM customers) AS keys,
  (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM customers)) AS relanded_copies,
  (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(DISTINCT last_edited_when) > 1)) AS versioned_keys
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS rows, (SELECT count(DISTINCT invoice_id) FROM invoices) AS keys,
  (SELECT count(*) FROM invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS exact_duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM invoices)) AS relanded_copies,
  (SELECT count(*) FROM (SELECT invoice_id FROM invoices GROUP BY 1 HAVING count(DISTINCT last_edited_when) > 1)) AS versioned_keys
UNION ALL
SELECT 'invoice_lines' AS table_name, (SELECT count(*) FROM invoice_lines) AS rows, (SELECT count(DISTINCT invoice_line_id) FROM invoice_lines) AS keys,
  (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS exact_duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_year, ingestion_month, ingestion_day) FROM invoice_lines)) AS relanded_copies,
  (SELECT count(*) FROM (SELECT invoice_line_id FROM invoice_lines GROUP BY 1 HAVING count(DISTINCT last_edited_when) > 1)) AS versioned_keys
