-- Newest version of each delivery_methods row: greatest last_edited_when, then the latest landing date.
SELECT * FROM delivery_methods
QUALIFY row_number() OVER (
  PARTITION BY delivery_method_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
