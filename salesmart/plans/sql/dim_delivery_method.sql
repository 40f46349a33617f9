-- uses: current_delivery_methods
SELECT delivery_method_id AS delivery_method_key, delivery_method_name, 2025 AS execution_year, 1 AS execution_month, 10 AS execution_day
FROM current_delivery_methods
