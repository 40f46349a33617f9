-- uses: current_stock_items, current_suppliers, current_package_types
SELECT s.stock_item_id AS product_key, s.stock_item_name AS product_name, p.supplier_name, s.color_id,
       k.package_type_name, s.brand, s.size, s.barcode, s.tax_rate, s.unit_price, s.recommended_retail_price,
       s.typical_weight_per_unit,
       CASE WHEN json_valid(s.custom_fields) AND json_type(s.custom_fields) = 'OBJECT'
             AND json_type(s.custom_fields, '$.Tags') = 'ARRAY'
            THEN CAST(json_extract(s.custom_fields, '$.Tags') AS VARCHAR[]) END AS tags,
       CASE WHEN json_valid(s.custom_fields) AND json_type(s.custom_fields) = 'OBJECT'
            THEN json_extract_string(s.custom_fields, '$.CountryOfManufacture') END AS manufacturer,
       2025 AS execution_year, 1 AS execution_month, 10 AS execution_day
FROM current_stock_items s
LEFT JOIN current_suppliers p ON p.supplier_id = s.supplier_id
LEFT JOIN current_package_types k ON k.package_type_id = s.unit_package_id
