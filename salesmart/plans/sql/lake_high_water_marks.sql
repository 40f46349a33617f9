SELECT 'stock_items' AS table_name, CAST(max(stock_item_id) AS BIGINT) AS id_mark, CAST(max(last_edited_when) AS DATE) AS date_mark FROM stock_items WHERE make_date(ingestion_year, ingestion_month, ingestion_day) < DATE '2024-01-01'
UNION ALL
SELECT 'customers' AS table_name, CAST(max(customer_id) AS BIGINT) AS id_mark, CAST(max(last_edited_when) AS DATE) AS date_mark FROM customers WHERE make_date(ingestion_year, ingestion_month, ingestion_day) < DATE '2024-01-01'
UNION ALL
SELECT 'invoices' AS table_name, CAST(max(invoice_id) AS BIGINT) AS id_mark, CAST(max(last_edited_when) AS DATE) AS date_mark FROM invoices WHERE make_date(ingestion_year, ingestion_month, ingestion_day) < DATE '2024-01-01'
UNION ALL
SELECT 'invoice_lines' AS table_name, CAST(max(invoice_line_id) AS BIGINT) AS id_mark, CAST(max(last_edited_when) AS DATE) AS date_mark FROM invoice_lines WHERE make_date(ingestion_year, ingestion_month, ingestion_day) < DATE '2024-01-01'
