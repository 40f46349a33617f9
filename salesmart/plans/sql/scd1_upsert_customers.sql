WITH t AS (SELECT * FROM customers WHERE make_date(ingestion_year, ingestion_month, ingestion_day) <= DATE '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1),
i AS (SELECT * FROM customers WHERE make_date(ingestion_year, ingestion_month, ingestion_day) > DATE '2023-01-01' AND make_date(ingestion_year, ingestion_month, ingestion_day) <= DATE '2023-06-30'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1)
SELECT customer_id, customer_name, buying_group_id, delivery_city_id, credit_limit, last_edited_when, make_date(ingestion_year, ingestion_month, ingestion_day) AS landed_on FROM i
UNION ALL
SELECT customer_id, customer_name, buying_group_id, delivery_city_id, credit_limit, last_edited_when, make_date(ingestion_year, ingestion_month, ingestion_day) AS landed_on FROM t WHERE customer_id NOT IN (SELECT customer_id FROM i)
