-- Newest version of each state_provinces row: greatest last_edited_when, then the latest landing date.
SELECT * FROM state_provinces
QUALIFY row_number() OVER (
  PARTITION BY state_province_id
  ORDER BY last_edited_when DESC, ingestion_year DESC, ingestion_month DESC, ingestion_day DESC) = 1
