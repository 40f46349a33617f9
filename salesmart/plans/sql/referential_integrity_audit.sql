SELECT 'customers' AS child_table, 'delivery_city_id' AS child_column, 'cities' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.delivery_city_id) AS orphan_values
FROM customers x WHERE x.delivery_city_id IS NOT NULL AND x.delivery_city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'suppliers' AS child_table, 'delivery_city_id' AS child_column, 'cities' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.delivery_city_id) AS orphan_values
FROM suppliers x WHERE x.delivery_city_id IS NOT NULL AND x.delivery_city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'cities' AS child_table, 'state_province_id' AS child_column, 'state_provinces' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.state_province_id) AS orphan_values
FROM cities x WHERE x.state_province_id IS NOT NULL AND x.state_province_id NOT IN (SELECT state_province_id FROM state_provinces WHERE state_province_id IS NOT NULL)
UNION ALL
SELECT 'state_provinces' AS child_table, 'country_id' AS child_column, 'countries' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.country_id) AS orphan_values
FROM state_provinces x WHERE x.country_id IS NOT NULL AND x.country_id NOT IN (SELECT country_id FROM countries WHERE country_id IS NOT NULL)
UNION ALL
SELECT 'customers' AS child_table, 'delivery_method_id' AS child_column, 'delivery_methods' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.delivery_method_id) AS orphan_values
FROM customers x WHERE x.delivery_method_id IS NOT NULL AND x.delivery_method_id NOT IN (SELECT delivery_method_id FROM delivery_methods WHERE delivery_method_id IS NOT NULL)
UNION ALL
SELECT 'invoices' AS child_table, 'delivery_method_id' AS child_column, 'delivery_methods' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.delivery_method_id) AS orphan_values
FROM invoices x WHERE x.delivery_method_id IS NOT NULL AND x.delivery_method_id NOT IN (SELECT delivery_method_id FROM delivery_methods WHERE delivery_method_id IS NOT NULL)
UNION ALL
SELECT 'stock_items' AS child_table, 'supplier_id' AS child_column, 'suppliers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.supplier_id) AS orphan_values
FROM stock_items x WHERE x.supplier_id IS NOT NULL AND x.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT 'stock_items' AS child_table, 'unit_package_id' AS child_column, 'package_types' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.unit_package_id) AS orphan_values
FROM stock_items x WHERE x.unit_package_id IS NOT NULL AND x.unit_package_id NOT IN (SELECT package_type_id FROM package_types WHERE package_type_id IS NOT NULL)
UNION ALL
SELECT 'invoice_lines' AS child_table, 'package_type_id' AS child_column, 'package_types' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.package_type_id) AS orphan_values
FROM invoice_lines x WHERE x.package_type_id IS NOT NULL AND x.package_type_id NOT IN (SELECT package_type_id FROM package_types WHERE package_type_id IS NOT NULL)
UNION ALL
SELECT 'invoices' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.customer_id) AS orphan_values
FROM invoices x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'special_deals' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.customer_id) AS orphan_values
FROM special_deals x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'invoices' AS child_table, 'salesperson_person_id' AS child_column, 'people' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.salesperson_person_id) AS orphan_values
FROM invoices x WHERE x.salesperson_person_id IS NOT NULL AND x.salesperson_person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'invoices' AS child_table, 'contact_person_id' AS child_column, 'people' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.contact_person_id) AS orphan_values
FROM invoices x WHERE x.contact_person_id IS NOT NULL AND x.contact_person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'invoice_lines' AS child_table, 'invoice_id' AS child_column, 'invoices' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.invoice_id) AS orphan_values
FROM invoice_lines x WHERE x.invoice_id IS NOT NULL AND x.invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'invoice_lines' AS child_table, 'stock_item_id' AS child_column, 'stock_items' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.stock_item_id) AS orphan_values
FROM invoice_lines x WHERE x.stock_item_id IS NOT NULL AND x.stock_item_id NOT IN (SELECT stock_item_id FROM stock_items WHERE stock_item_id IS NOT NULL)
UNION ALL
SELECT 'special_deals' AS child_table, 'stock_item_id' AS child_column, 'stock_items' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.stock_item_id) AS orphan_values
FROM special_deals x WHERE x.stock_item_id IS NOT NULL AND x.stock_item_id NOT IN (SELECT stock_item_id FROM stock_items WHERE stock_item_id IS NOT NULL)
