-- Newest version of each customer_payments row: greatest last_edited_when, then the latest landing date.
SELECT * FROM customer_payments
QUALIFY row_number() OVER (
  PARTITION BY payment_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
