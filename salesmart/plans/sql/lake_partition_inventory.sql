SELECT 'countries' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT country_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM countries GROUP BY 2
UNION ALL
SELECT 'state_provinces' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT state_province_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM state_provinces GROUP BY 2
UNION ALL
SELECT 'cities' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT city_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM cities GROUP BY 2
UNION ALL
SELECT 'delivery_methods' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT delivery_method_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM delivery_methods GROUP BY 2
UNION ALL
SELECT 'package_types' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT package_type_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM package_types GROUP BY 2
UNION ALL
SELECT 'suppliers' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT supplier_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM suppliers GROUP BY 2
UNION ALL
SELECT 'people' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT person_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM people GROUP BY 2
UNION ALL
SELECT 'special_deals' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT special_deal_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM special_deals GROUP BY 2
UNION ALL
SELECT 'stock_items' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT stock_item_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM stock_items GROUP BY 2
UNION ALL
SELECT 'customers' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM customers GROUP BY 2
UNION ALL
SELECT 'invoices' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT invoice_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM invoices GROUP BY 2
UNION ALL
SELECT 'invoice_lines' AS table_name, make_date(ingestion_year, ingestion_month, ingestion_day) AS landing_date, count(*) AS rows, count(DISTINCT invoice_line_id) AS distinct_keys, min(last_edited_when) AS min_edited, max(last_edited_when) AS max_edited FROM invoice_lines GROUP BY 2
