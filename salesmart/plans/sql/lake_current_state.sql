SELECT * FROM customers
WHERE make_date(ingestion_year, ingestion_month, ingestion_day) <= DATE '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY customer_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
